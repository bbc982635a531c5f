"""Tests for loading CSV with schema inference, using synthetic valid and corrupt files."""

import bz2
import csv
import gzip
import io
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowsieve.plans.load import load_csv
from flowsieve.sources import raw_folder
from flowsieve.sources.file_blocks import Block, count_lines
from tests.awkward_tables import BOM
from tests.support import collect_sorted_rows


@pytest.fixture
def load(spark, tmp_path):
    def write_and_load(files, **options):
        (tmp_path / "in").mkdir(exist_ok=True)
        for name, content in files.items():
            data = content.encode() if isinstance(content, str) else content
            (tmp_path / "in" / name).write_bytes(data)
        return load_csv(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", schema=None, **options
        )

    return write_and_load


def format_csv(rows, **dialect):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


@given(st.text("ab\r\n", max_size=30), st.integers(1, 9), st.integers(1, 9))
def test_line_splitting_is_independent_of_block_and_chunk_size(
    text, block_bytes, chunk_bytes
):
    file = pa.BufferReader(text.encode())
    blocks = [
        Block(file, start, start + block_bytes) for start in range(0, 30, block_bytes)
    ]
    chunks = [chunk for block in blocks for chunk in block.texts(chunk_bytes)]
    assert [
        line for chunk in chunks for line in chunk.splitlines()
    ] == text.encode().splitlines()
    assert sum(map(count_lines, chunks)) == len(text.splitlines())


def test_infers_types_from_all_non_missing_values(load):
    header = f"{BOM}id,a.b,c d,share,huge,void"
    loaded = load(
        {"t.csv": f'{header}\n1,NA,-,1,1,\n\n"2",4,x,2e-1,{2**63},""\n3,"a,b"\n'}
    )
    expected_types = ["bigint", "bigint", "string", "double", "string", "string"]
    assert loaded.rows.dtypes[1:] == list(
        zip(header[1:].split(","), expected_types, strict=True)
    )
    assert collect_sorted_rows(loaded.rows) == [
        ("t.csv", 1, None, "-", 1.0, "1", None),
        ("t.csv", 2, 4, "x", 0.2, str(2**63), None),
    ]
    assert collect_sorted_rows(loaded.quarantine) == [
        ("t.csv", 5, "width", None, '3,"a,b"')
    ]


def test_schema_drift_does_not_drop_rows(load):
    loaded = load(
        {
            "1.csv": "id,size,kind\n1,10,a",
            "2.csv": "id,bytes,kind\n2,20,b",
            "3.csv": '"kind","id"\r\nc,3\r\n',
            "4.csv": "id,size,kind,note\n4,40,d,new",
            "5.csv": "",
        }
    )
    assert collect_sorted_rows(loaded.rows, "id", "size", "bytes", "kind", "note") == [
        (1, 10, None, "a", None),
        (2, None, 20, "b", None),
        (3, None, None, "c", None),
        (4, 40, None, "d", "new"),
    ]
    assert loaded.quarantine.isEmpty()


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_text_round_trips_across_dialects_and_block_sizes(
    load, monkeypatch, block_bytes
):
    monkeypatch.setattr(raw_folder, "BLOCK_BYTES", block_bytes)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(',"\\\r\n \t#é😀\0\ufeff\u2028', k=9)) for _ in range(60)
    ]
    rows = [("id", "text"), *enumerate(texts)]
    long_row = (99, 'long,"\n' * 1_000_000)
    plain_rows = [(n, f"plain {n}") for n in range(200)]
    loaded = load(
        {
            "a.csv": format_csv(rows),
            "b.csv.gz": gzip.compress(
                (BOM + format_csv(rows, quoting=csv.QUOTE_ALL)).encode()
            ),
            "c.data": bz2.compress(format_csv([*rows, long_row]).encode()),
            "d.csv": format_csv([rows[0], *plain_rows, ("short",)]),
        }
    )
    assert collect_sorted_rows(loaded.rows, "id", "text") == sorted(
        [*rows[1:] * 3, long_row, *plain_rows]
    )
    assert collect_sorted_rows(loaded.quarantine, "file_name", "line_no") == [
        ("d.csv", 202)
    ]


def test_duplicate_and_reserved_columns_are_renamed_without_data_loss(load):
    df = load({"t.csv": "line,a,a,A,,outcome,names\n1,2,3,4,5,6,7"}).rows.drop(
        "file_name"
    )
    assert df.columns == ["line_", "a", "a.1", "A_", "_", "outcome_", "names"]
    assert collect_sorted_rows(df) == [(1, 2, 3, 4, 5, 6, 7)]


def test_accepts_empty_directory_and_rejects_too_many_columns(load):
    assert load({}).rows.isEmpty()
    with pytest.raises(ValueError, match="more than 2 columns"):
        load({"t.csv": "a,b,c"}, max_columns=2)
