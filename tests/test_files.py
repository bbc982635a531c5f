"""Tests for the on-disk output of the file jobs, using synthetic valid and corrupt deliveries."""

import gzip
import hashlib
import uuid
from pathlib import Path

import pytest

from flowsieve.operators.file_checks import check_folder, fingerprint_folder
from flowsieve.plans import rebuild
from flowsieve.plans.ingest import ingest
from flowsieve.plans.rebuild import Build
from flowsieve.queries import files, files_sql
from flowsieve.session import setting
from flowsieve.sources import file_blocks, raw_folder
from flowsieve.sources.csv_lines import read_lines
from flowsieve.sources.folders import VersionedFolder
from flowsieve.sources.raw_folder import RawFolder, place_files
from flowsieve.sources.tables import read_table, create_small_df
from tests.awkward_tables import BOM
from tests.support import (
    HEADER,
    assert_tables_equal,
    make_csv_text,
    make_flow,
    get_latest_output_path,
    collect_sorted_rows,
    run_sql,
)

FIRST = BOM + make_csv_text([make_flow(1, proto="né")]).replace("\n", "\r\n")
SECOND = make_csv_text([make_flow(2)])


def in_use(folder):
    return {
        path.name: path.read_bytes().decode()
        for path in folder.iterdir()
        if path.is_file()
    }


@pytest.fixture
def land(spark, tmp_path):
    """Ingest (name, content) deliveries of the one-row files a.csv and b.csv into `raw`."""
    expected = create_small_df(
        spark,
        [("a.csv", "train", 1), ("b.csv", "test", 1)],
        "file_name string, src string, expected_rows bigint",
    )

    def run_ingest(payloads, force=False):
        rows = [(n, *payload) for n, payload in enumerate(payloads)]
        deliveries = create_small_df(
            spark, rows, "delivery_id long, file_name string, content string"
        )
        return ingest(
            expected, deliveries, f"{tmp_path}/raw", f"{tmp_path}/report", force=force
        )

    return run_ingest


def test_ingest_preserves_bytes_and_rerun_repairs_only_corrupt_files(land, tmp_path):
    raw_dir = tmp_path / "raw"
    payloads = [
        ("a.csv", HEADER),
        ("a.csv", FIRST),
        ("a.csv", SECOND),
        ("b.csv", SECOND),
    ]
    report = collect_sorted_rows(land(payloads))
    assert in_use(raw_dir) == {"a.csv": FIRST, "b.csv": SECOND}

    original_mtime = (raw_dir / "a.csv").stat().st_mtime_ns
    (raw_dir / "b.csv").write_text(SECOND[:50])
    assert collect_sorted_rows(land(payloads)) == report
    assert in_use(raw_dir) == {"a.csv": FIRST, "b.csv": SECOND}
    assert (raw_dir / "a.csv").stat().st_mtime_ns == original_mtime


def test_forced_ingest_archives_replaced_and_removed_files(land, tmp_path):
    raw_dir = tmp_path / "raw"
    payloads = [
        ("a.csv", FIRST),
        ("b.csv", FIRST),
        ("a.csv", SECOND),
        ("b.csv", "<html>"),
    ]
    land(payloads)
    assert collect_sorted_rows(land(payloads, force=True), "action") == [
        ("failed",),
        ("replaced",),
    ]
    assert collect_sorted_rows(land(payloads, force=True), "action") == [
        ("failed",),
        ("unchanged",),
    ]
    assert in_use(raw_dir) == {"a.csv": SECOND}
    assert [path.read_bytes().decode() for path in raw_dir.glob("_retired/*/*")] == [
        FIRST,
        FIRST,
    ]
    assert collect_sorted_rows(land(payloads), "file_name", "delivery_id") == [
        ("a.csv", 2),
        ("b.csv", 1),
    ]


def test_file_names_round_trip_without_path_traversal(spark, tmp_path):
    names = [
        "a b+c.csv",
        "../up.csv",
        "/top",
        "_hidden",
        ".dot",
        "..",
        "100%2F.csv",
        "é:[*]=?",
    ]
    names += [
        "流" * 80 + ".csv",
        "e\u0301\u00a0😀;&.csv",
        "plain.csv.gz",
        "x._COPYING_",
    ]
    folder = tmp_path / "raw files"
    names_df = create_small_df(spark, zip(names), "file_name string")
    place_files(names_df.withColumn("content", names_df.file_name), str(folder))
    assert [path.name for path in tmp_path.iterdir()] == ["raw files"]
    lines = read_lines(RawFolder(spark, str(folder)))
    assert collect_sorted_rows(lines, "file_name", "line") == [
        (name, name) for name in sorted(names)
    ]


def test_fingerprint_is_sha256_prefix_including_empty_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("abc")
    (tmp_path / "b.txt").touch()
    actual = collect_sorted_rows(
        fingerprint_folder(RawFolder(spark, str(tmp_path))), "n_bytes", "fingerprint"
    )
    assert actual == [(0, "e3b0c44298fc1c14"), (3, "ba7816bf8f01cfea")]


def test_files_over_binary_size_limit_are_verified_in_chunks(
    spark, land, tmp_path, monkeypatch
):
    payloads = [("a.csv", FIRST), ("b.csv", SECOND)]
    report = collect_sorted_rows(land(payloads))
    monkeypatch.setattr(file_blocks, "CHUNK_BYTES", 7)
    with setting(spark, "spark.sql.sources.binaryFile.maxLength", "10"):
        assert collect_sorted_rows(land(payloads)) == report
        actual = collect_sorted_rows(
            fingerprint_folder(RawFolder(spark, f"{tmp_path}/raw")), "sha256"
        )
    assert actual == sorted(
        (hashlib.sha256(text.encode()).hexdigest(),) for text in (FIRST, SECOND)
    )
    assert not list(tmp_path.glob("raw/_retired/*"))


def test_inferred_schema_scan_keeps_all_rows_with_correct_field_count(
    spark, sample_dir
):
    expected_sql = f"""
        WITH {files_sql.PARSED}
        SELECT file_name, proto, attack_cat FROM parsed JOIN landed USING (delivery_id)
        WHERE reason IS DISTINCT FROM 'width'
    """
    scanned = files.csv_scan(spark, sample_dir).select(
        "file_name", "proto", "attack_cat"
    )
    assert_tables_equal(scanned, run_sql(sample_dir, expected_sql))


def test_plain_and_compressed_reads_match_across_block_sizes(
    spark, tmp_path, monkeypatch
):
    text = make_csv_text(make_flow(n, label=n % 50) for n in range(300)).replace(
        "\n17,", "\n\n17,"
    )
    contents = {
        "lf.csv": text.encode(),
        "crlf.csv": (BOM + text.replace("\n", "\r\n")).encode(),
        "cr é%.csv": text.replace("\n", "\r").rstrip().encode(),
        "zipped.csv.gz": gzip.compress((BOM + text).encode(), compresslevel=0),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    lines = list(enumerate(text.splitlines(), 1))
    expected = create_small_df(
        spark, zip(contents, [301] * 4), "file_name string, expected_rows long"
    )

    for block_bytes, min_blocks in [(1 << 20, 4), (9_001, 16)]:
        monkeypatch.setattr(raw_folder, "BLOCK_BYTES", block_bytes)
        folder = RawFolder(spark, str(tmp_path))
        assert folder.blocks().count() >= min_blocks
        actual = collect_sorted_rows(read_lines(folder))
        assert actual == [
            (name, HEADER, *line) for name in sorted(contents) for line in lines
        ]
        filtered_lines = read_lines(
            RawFolder(spark, str(tmp_path), expected.filter("file_name = 'lf.csv'"))
        )
        assert collect_sorted_rows(
            filtered_lines.groupBy(*expected.columns).count()
        ) == [("lf.csv", 301, 302)]
        assert (
            collect_sorted_rows(check_folder(expected, str(tmp_path)), "valid")
            == [(True,)] * 4
        )


def test_reading_large_file_does_not_checkpoint_its_content(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_folder, "BLOCK_BYTES", 500_000)
    (tmp_path / "a.csv").write_text("\n".join(uuid.uuid4().hex for _ in range(60_000)))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.rglob("part-*"))
    lines = read_lines(RawFolder(spark, str(tmp_path)))
    assert lines.selectExpr("count(DISTINCT line_no)", "max(line_no)").first() == (
        60_000,
        60_000,
    )
    assert (
        sum(
            path.stat().st_size for path in set(checkpoint_dir.rglob("part-*")) - before
        )
        < 20_000
    )


def test_interrupted_build_resumes_and_ignores_partial_output(
    spark, awkward_dir, tmp_path, monkeypatch
):
    expected = read_table(spark, awkward_dir, "expected_files")
    deliveries = read_table(spark, awkward_dir, "file_deliveries")

    def interrupt_write(train, test, store_dir, *args):
        with VersionedFolder(spark, store_dir).publish() as path:
            train.write.parquet(f"{path}/rows/split=train")
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rebuild, "prepare", interrupt_write)
        Build(spark, str(tmp_path)).run(expected, deliveries)
    build = Build(spark, str(tmp_path))
    build.run(expected, deliveries)

    assert_tables_equal(
        build.summary(), run_sql(awkward_dir, files_sql.REBUILD_FROM_FILES)
    )
    assert len(list(tmp_path.glob("*/*/_COMPLETE"))) == len(rebuild.STAGES)
    lineage = spark.read.json(
        f"{get_latest_output_path(spark, tmp_path / 'artifacts')}/raw_files"
    )
    expected_fingerprints = run_sql(
        awkward_dir, files_sql.FOLDER_FINGERPRINTS
    ).drop_columns("n_bytes")
    assert_tables_equal(
        lineage.select("file_name", "fingerprint"), expected_fingerprints
    )
    for overrides in ({"seed": 7}, {"val_fraction": 0.5}):
        with pytest.raises(ValueError, match="was built with"):
            build.run(expected, deliveries, **overrides)
