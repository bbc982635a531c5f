"""Tests that truncated and corrupt files are reported individually. All files are synthetic."""

import bz2
import gzip
import hashlib
import io

import pyarrow as pa
import pytest

from flowsieve.cli import main
from flowsieve.operators.file_checks import check_folder, fingerprint_folder
from flowsieve.plans import ingest
from flowsieve.plans.load import load_csv
from flowsieve.schemas import RAW_FLOW_SCHEMA
from flowsieve.sources import file_blocks, raw_folder
from flowsieve.sources.file_blocks import Block, CorruptFileError
from flowsieve.sources.raw_folder import RawFolder
from flowsieve.sources.tables import create_small_df
from tests.support import HEADER, make_csv_text, make_flow, collect_sorted_rows

ROWS = 200
TEXT = make_csv_text(make_flow(n, sbytes=n**5) for n in range(ROWS))
ZIPPED = gzip.compress(TEXT.encode())
CORRUPT_FILES = {
    "cut.csv": ZIPPED[: len(ZIPPED) // 2],
    "checksum.csv": ZIPPED[:-8] + bytes(4) + ZIPPED[-4:],
    "padded.csv": ZIPPED + b"<html>",
}
NON_UTF8_FILES = {"latin.csv": TEXT.encode()[:-3] + b"\xe9,0\n"}
FILES = (
    CORRUPT_FILES
    | NON_UTF8_FILES
    | {"good.csv": ZIPPED, "short.csv": gzip.compress(HEADER.encode())}
)


def short_digest(content):
    return hashlib.sha256(content).hexdigest()[:16]


@pytest.fixture
def raw(tmp_path):
    (tmp_path / "raw").mkdir()
    for name, content in FILES.items():
        (tmp_path / "raw" / name).write_bytes(content)
    return tmp_path / "raw"


@pytest.fixture
def expected(spark):
    rows = [(name, "train", ROWS) for name in [*FILES, "absent.csv"]]
    return create_small_df(
        spark, rows, "file_name string, src string, expected_rows long"
    )


@pytest.fixture
def deliveries(spark):
    """Return an invalid delivery followed by a valid one for every file except `padded.csv`."""
    names = [
        "absent.csv",
        "checksum.csv",
        "cut.csv",
        "good.csv",
        "latin.csv",
        "short.csv",
    ]
    rows = [
        (10 * n + attempt, name, [HEADER, TEXT][attempt])
        for n, name in enumerate(names)
        for attempt in (0, 1)
    ]
    return create_small_df(
        spark, rows, "delivery_id long, file_name string, content string"
    )


@pytest.mark.parametrize(
    "compress",
    [gzip.compress, bz2.compress, lambda data: pa.compress(data, "zstd", asbytes=True)],
)
def test_compressed_file_truncated_at_any_offset_is_corrupt(compress):
    compressed = compress(TEXT.encode())
    assert b"".join(Block(pa.BufferReader(compressed * 2)).texts()) == TEXT.encode() * 2
    for length in range(10, len(compressed)):
        with pytest.raises(CorruptFileError):
            list(Block(pa.BufferReader(compressed[:length])).texts())


def test_storage_error_is_not_reported_as_corruption():
    class FlakyStream(io.BytesIO):
        def read(self, size):
            if size > 10:
                raise TimeoutError("no answer")
            return super().read(size)

    with pytest.raises(TimeoutError):
        list(Block(pa.PythonFile(FlakyStream(ZIPPED), "r")).texts())


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_corrupt_files_fail_validation_independently(
    expected, raw, monkeypatch, block_bytes
):
    monkeypatch.setattr(raw_folder, "BLOCK_BYTES", block_bytes)
    checks_df = check_folder(expected, str(raw))
    actual_df = checks_df.selectExpr(
        "file_name", "present", "left(damage, 4)", "data_rows", "valid"
    )
    assert collect_sorted_rows(actual_df) == [
        ("absent.csv", False, None, None, False),
        ("checksum.csv", True, "gzip", None, False),
        ("cut.csv", True, "gzip", None, False),
        ("good.csv", True, None, ROWS, True),
        ("latin.csv", True, "UTF-", None, False),
        ("padded.csv", True, "gzip", None, False),
        ("short.csv", True, None, 0, False),
    ]


def test_corrupt_files_are_fingerprinted(spark, raw):
    actual = collect_sorted_rows(
        fingerprint_folder(RawFolder(spark, str(raw))).drop("sha256")
    )
    assert actual == sorted(
        (name, len(data), short_digest(data)) for name, data in FILES.items()
    )


@pytest.mark.parametrize(
    "schema", [RAW_FLOW_SCHEMA, None], ids=["declared", "inferred"]
)
def test_load_quarantines_entire_corrupt_files(
    spark, raw, tmp_path, monkeypatch, schema
):
    monkeypatch.setattr(raw_folder, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(file_blocks, "CHUNK_BYTES", 1000)
    loaded = load_csv(spark, str(raw), f"{tmp_path}/out", schema)
    counts_df = loaded.rows.groupBy("file_name").count()
    assert collect_sorted_rows(counts_df) == [("good.csv", ROWS), ("latin.csv", ROWS)]
    assert collect_sorted_rows(loaded.rows, "attack_cat")[-1] == (
        "Normal\N{REPLACEMENT CHARACTER}",
    )
    assert collect_sorted_rows(loaded.quarantine) == [
        (name, 1, "unreadable", None, None) for name in sorted(CORRUPT_FILES)
    ]


def test_ingest_replaces_corrupt_files_and_matches_compressed_files_to_deliveries(
    expected, deliveries, raw, tmp_path
):
    report_df = ingest.ingest(expected, deliveries, str(raw), f"{tmp_path}/report")
    expected_delivery_ids = [(None,), (1,), (11,), (21,), (31,), (41,), (51,)]
    assert collect_sorted_rows(report_df, "delivery_id") == expected_delivery_ids
    assert (raw / "cut.csv").read_text() == TEXT and (
        raw / "good.csv"
    ).read_bytes() == ZIPPED


def test_heal_reports_file_status_and_is_idempotent(
    spark, expected, deliveries, raw, tmp_path
):
    def get_mtimes():
        return {path.name: path.stat().st_mtime_ns for path in raw.glob("*.csv")}

    original_mtimes = get_mtimes()
    report_df = ingest.heal(expected, deliveries, str(raw), f"{tmp_path}/report")
    file_digests = {name: short_digest(data) for name, data in FILES.items()}
    content_digest = short_digest(TEXT.encode())
    assert collect_sorted_rows(report_df.drop("src", "damage")) == [
        ("absent.csv", "absent", None, "healed", 1, content_digest),
        (
            "checksum.csv",
            "unreadable",
            file_digests["checksum.csv"],
            "healed",
            11,
            content_digest,
        ),
        (
            "cut.csv",
            "unreadable",
            file_digests["cut.csv"],
            "healed",
            21,
            content_digest,
        ),
        ("good.csv", "valid", file_digests["good.csv"], "kept", 31, content_digest),
        (
            "latin.csv",
            "unreadable",
            file_digests["latin.csv"],
            "healed",
            41,
            content_digest,
        ),
        ("padded.csv", "unreadable", file_digests["padded.csv"], "failed", None, None),
        (
            "short.csv",
            "invalid",
            file_digests["short.csv"],
            "healed",
            51,
            content_digest,
        ),
    ]
    healed_mtimes = get_mtimes()
    assert (
        healed_mtimes["good.csv"] == original_mtimes["good.csv"]
        and "padded.csv" not in healed_mtimes
    )
    assert {
        gzip.decompress((raw / name).read_bytes()).decode() for name in healed_mtimes
    } == {TEXT}

    expected.write.parquet(f"{tmp_path}/expected")
    deliveries.write.parquet(f"{tmp_path}/deliveries")
    options = [
        f"--{name}={tmp_path}/{name}"
        for name in ("expected", "deliveries", "raw", "out")
    ]
    assert main(["heal", *options], spark) == 1
    assert get_mtimes() == healed_mtimes


def test_file_corrupted_during_write_is_marked_failed_and_removed(
    expected, deliveries, raw, tmp_path, monkeypatch
):
    def place_and_truncate(files, folder, compression=None):
        raw_folder.place_files(files, folder, compression)
        if compression:
            (raw / "cut.csv").write_bytes(ZIPPED[:100])

    monkeypatch.setattr(ingest, "place_files", place_and_truncate)
    report_df = ingest.heal(expected, deliveries, str(raw), f"{tmp_path}/report")
    failed = collect_sorted_rows(
        report_df.filter("action = 'failed'"), "file_name", "delivery_id", "fingerprint"
    )
    assert failed == [("cut.csv", None, None), ("padded.csv", None, None)]
    assert not (raw / "cut.csv").exists()
