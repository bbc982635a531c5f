"""Tests for strict CSV parsing in single-task and parallel reads. The corrupt files are synthetic."""

import gzip
import random
import tracemalloc
from functools import reduce
from itertools import batched, pairwise
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowsieve.cli import main
from flowsieve.plans.load import load_csv, read_loaded
from flowsieve.sources import csv_records, file_blocks, raw_folder
from flowsieve.sources.csv_syntax import TEXT, WHOLE, TextChunk
from flowsieve.sources.file_blocks import Block
from flowsieve.sources.raw_folder import RawFolder
from flowsieve.sources.record_borders import find_record_boundaries, summarize_chunk
from tests.awkward_tables import BOM
from tests.line_by_line import reference_parse_csv
from tests.support import collect_sorted_rows

CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    "\n",
    "\n",
    "\r",
    "\r\n",
    "7",
    "é",
    '\n7,"',
    '",7\n',
    '"\n',
    '\n"',
]
texts = st.lists(st.sampled_from(CSV_FRAGMENTS), min_size=1, max_size=40).map("".join)
columns = st.lists(st.booleans(), min_size=1, max_size=3)


@pytest.fixture
def load(spark, tmp_path):
    def write_and_load(files, types=None):
        (tmp_path / "in").mkdir()
        for name, content in files.items():
            (tmp_path / "in" / name).write_bytes(content)
        return load_csv(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", schema=None, types=types
        )

    return write_and_load


def outcomes(line_numbers, records):
    pairs = zip(line_numbers, pa.array(records).to_pylist())
    return [
        (line_no, record.get("fields") or record["line"]) for line_no, record in pairs
    ]


@settings(max_examples=600, deadline=None)
@given(texts, columns, st.integers(1, 4), st.integers(1, 4))
def test_record_boundaries_match_reference_parser_for_any_block_split(
    text, integer_flags, lines_per_chunk, chunks_per_block
):
    column_types = bytes(WHOLE if is_integer else TEXT for is_integer in integer_flags)
    data = text.encode()
    chunks = [
        summarize_chunk(b"".join(batch), column_types)
        for batch in batched(data.splitlines(True), lines_per_chunk)
    ]
    blocks = [
        reduce(lambda acc, chunk: acc.then(chunk, column_types), batch)
        for batch in batched(chunks, chunks_per_block)
    ]
    actual = []
    for (start, line_offset), (end, _) in pairwise(
        sorted(set(find_record_boundaries(blocks, column_types)))
    ):
        line_indices, records = TextChunk(data[start:end]).read(
            ["name"] * len(column_types), column_types
        )
        actual += outcomes(line_offset + line_indices + 1, records)
    assert actual == reference_parse_csv(text, integer_flags)


@settings(max_examples=200, deadline=None)
@given(texts, st.integers(1, 20), st.sampled_from([bytes, gzip.compress]))
def test_parsing_is_independent_of_chunk_size(text, chunk_bytes, compress):
    file = pa.BufferReader(compress(f'{BOM}\nn,"two\r\nlines"\n{text}'.encode()))
    with patch.object(file_blocks, "CHUNK_BYTES", chunk_bytes):
        header, *batches = csv_records._records({"n": WHOLE}, Block(file))
    assert header[0] == ["n", "two\r\nlines"]
    actual = [outcome for _, *batch in batches for outcome in outcomes(*batch)]
    assert actual == reference_parse_csv(text, [True, False], first_line=4)


def test_malformed_lines_are_quarantined_with_location_and_reason(load):
    lines = [
        "id,note,share",
        '1,"sound, with ""quotes""',
        'and a break",0.5',
        '2,"never closed,1',
        "",
        '3,5" disk,1',
        '4,"closed"early,1',
        "5,too few",
        f"{2**63},beyond 64 bits,x",
        "7,junk,1d",
        f'" {-(2**63)} ",NA,"2e1"',
        '9,"cut off',
    ]
    loaded = load(
        {"t.csv": "\n".join(lines).encode()}, "id bigint, share double, extra bigint"
    )
    assert collect_sorted_rows(loaded.numbered_rows.drop("file_name")) == [
        (2, 1, 'sound, with "quotes"\nand a break', 0.5, None),
        (11, -(2**63), None, 20.0, None),
    ]
    reasons = {
        4: "quote",
        6: "quote",
        7: "quote",
        8: "width",
        9: "type",
        10: "type",
        12: "quote",
    }
    assert collect_sorted_rows(loaded.quarantine) == [
        (
            "t.csv",
            line_no,
            reason,
            {9: "id", 10: "share"}.get(line_no),
            lines[line_no - 1],
        )
        for line_no, reason in reasons.items()
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_unclosed_quote_quarantines_only_its_own_line(load, monkeypatch, block_bytes):
    monkeypatch.setattr(raw_folder, "BLOCK_BYTES", block_bytes)
    text = "id,note\n" + "".join(f"{n},note {n}\n" for n in range(1000)).replace(
        "\n5,", '\n5,"'
    )
    loaded = load({"a.csv": text.encode(), "b.gz": gzip.compress(text.encode())})
    valid_rows = [(n, f"note {n}") for n in range(1000) if n != 5]
    assert collect_sorted_rows(loaded.rows, "id", "note") == sorted(valid_rows * 2)
    assert (
        collect_sorted_rows(loaded.quarantine.drop("file_name"))
        == [(7, "quote", None, '5,"note 5')] * 2
    )


def test_multiline_csv_is_read_in_parallel(spark, load, tmp_path, monkeypatch):
    monkeypatch.setattr(raw_folder, "BLOCK_BYTES", 700)
    monkeypatch.setattr(file_blocks, "CHUNK_BYTES", 150)
    rng = random.Random(0)
    fragments = ['""', ",", "\n", "\r\n", "1,x,2"]
    notes = ["".join(rng.choices(fragments, k=n % 30)) for n in range(400)]
    notes[200] = "1,looks like a record,2\n" * 100
    body = "".join(
        f'{n},"{note}{'"' * (n % 23 > 0)},{n}\n' for n, note in enumerate(notes)
    )
    loaded = load({"t.csv": f"a,b,c\n{body}".encode()}, "a bigint, c bigint")

    expected = reference_parse_csv(body, [True, False, True], first_line=2)
    records = [
        (line_no, fields[1] or None)
        for line_no, fields in expected
        if isinstance(fields, list)
    ]
    assert collect_sorted_rows(loaded.numbered_rows, "line_no", "b") == records
    rejected = [(line_no, line) for line_no, line in expected if isinstance(line, str)]
    assert collect_sorted_rows(loaded.quarantine, "line_no", "line") == rejected
    records_df = csv_records.read_records(RawFolder(spark, f"{tmp_path}/in"))
    partition_sizes = [
        row[1] for row in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) >= 8 and max(partition_sizes) < sum(partition_sizes) / 3


def test_text_after_unclosed_quote_is_not_buffered(monkeypatch):
    monkeypatch.setattr(file_blocks, "CHUNK_BYTES", 1 << 16)
    compressed = gzip.compress(
        b'a,b\n1,"open\n' + (b"2," + b"x" * 997 + b"\n") * 20_000
    )
    tracemalloc.start()
    batches = csv_records._records({}, Block(pa.BufferReader(compressed)))
    n_lines = sum(len(line_numbers) for _, line_numbers, _ in batches)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_lines == 20_002 and peak_bytes < 2_000_000


def test_malformed_header_is_quarantined_but_still_provides_column_names(load):
    loaded = load(
        {"t.csv": b'id,"note\n1,"a"\n2,caf\xe9\n', "blank.csv": BOM.encode() + b"\r\n"}
    )
    assert collect_sorted_rows(loaded.rows, "id", "note") == [
        (1, "a"),
        (2, "caf\N{REPLACEMENT CHARACTER}"),
    ]
    assert collect_sorted_rows(loaded.quarantine) == [
        ("t.csv", 1, "quote", None, 'id,"note')
    ]


def test_load_command_applies_declared_types_and_rejects_unsupported_types(
    spark, tmp_path
):
    (tmp_path / "t.csv").write_text('id,note\n1,"a\nb,c\n2,"d"\n')
    command = [
        "load",
        "--infer",
        "--csv",
        f"{tmp_path}/t.csv",
        "--out",
        f"{tmp_path}/out",
    ]
    assert main([*command, "--types", "id bigint"], spark) == 0
    assert collect_sorted_rows(read_loaded(spark, f"{tmp_path}/out").rows) == [
        ("t.csv", 2, "d")
    ]
    with pytest.raises(ValueError, match="must be declared as"):
        main([*command, "--types", "id date"], spark)
