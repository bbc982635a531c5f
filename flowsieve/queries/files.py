"""Queries that ingest, validate and load delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.file_text import first_line
from flowsieve.operators import file_checks
from flowsieve.operators.joins import broadcast_if_small
from flowsieve.plans.ingest import ingest
from flowsieve.plans.load import load_csv
from flowsieve.plans.rebuild import Build
from flowsieve.roles import RAW_FLOWS
from flowsieve.schemas import RAW_FLOW_SCHEMA
from flowsieve.sources.csv_lines import explode_lines
from flowsieve.sources.csv_rows import infer_types, parse_lines, rejected_lines
from flowsieve.sources.raw_folder import RawFolder, place_files
from flowsieve.sources.scratch import checkpoint, scratch_path
from flowsieve.sources.tables import read_table, write_report


def ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first valid delivery of each expected file and report each file's status."""
    report = _ingest(spark, data_dir, scratch_path(spark, "raw"))
    return report.select(
        "file_name", "status", "delivery_id", "fingerprint", "rejected", "skipped"
    )


def refresh_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files, then force-refresh each from its latest delivery.

    A file is removed if its latest delivery is invalid.
    """
    raw_dir = scratch_path(spark, "raw")
    _ingest(spark, data_dir, raw_dir)
    return _ingest(spark, data_dir, raw_dir, force=True).selectExpr(
        "file_name",
        "delivery_id",
        "action",
        "old_fingerprint",
        "fingerprint AS new_fingerprint",
    )


def load_flow_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each delivery to a file and load the directory, quarantining invalid records."""
    deliveries_dir = scratch_path(spark, "deliveries")
    file_name = F.concat("delivery_id", F.lit(".csv"))
    place_files(
        _read_fetched_deliveries(spark, data_dir).withColumn("file_name", file_name),
        deliveries_dir,
    )
    flows = load_csv(spark, deliveries_dir, scratch_path(spark, "loaded")).rows
    delivery_id_expr = (
        "CAST(substring_index(file_name, '.', 1) AS bigint) AS delivery_id"
    )
    return flows.selectExpr(delivery_id_expr, *RAW_FLOW_SCHEMA.names)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested files without a schema; columns with non-numeric values become strings."""
    raw_dir = scratch_path(spark, "raw")
    _ingest(spark, data_dir, raw_dir)
    return load_csv(
        spark, raw_dir, scratch_path(spark, "loaded"), schema=None, roles=None
    ).rows


def csv_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each file's latest content and validate the directory against the expected files."""
    fetched = _read_fetched_deliveries(spark, data_dir)
    latest_dir = scratch_path(spark, "latest")
    latest_ids = checkpoint(
        fetched.groupBy("file_name").agg(F.max("delivery_id").alias("delivery_id"))
    )
    place_files(
        fetched.join(broadcast_if_small(latest_ids), "delivery_id", "left_semi"),
        latest_dir,
    )
    expected_files = read_table(spark, data_dir, "expected_files")
    return file_checks.check_folder(expected_files, latest_dir).drop("damage")


def file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each delivery's size and fingerprint, and the first delivery with the same content."""
    lineage = file_checks.trace_deliveries(
        read_table(spark, data_dir, "file_deliveries")
    )
    return write_report(lineage, scratch_path(spark, "lineage"))


def folder_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ingested file's size and fingerprint from its bytes in the raw directory."""
    raw_dir = scratch_path(spark, "raw")
    _ingest(spark, data_dir, raw_dir)
    return file_checks.fingerprint_folder(RawFolder(spark, raw_dir)).drop("sha256")


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types across deliveries with the flow header prefix and unique column names."""
    header = first_line(F.col("content"))
    column_names = F.split(header, ",")
    flow_files = _read_fetched_deliveries(spark, data_dir).filter(
        header.startswith(file_checks.FLOW_HEADER.prefix)
        & (F.array_distinct(column_names) == column_names)
    )
    return infer_types(explode_lines(flow_files.drop("file_name")))


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines rejected during loading, with their location and rejection reason."""
    lines = explode_lines(_read_fetched_deliveries(spark, data_dir).drop("file_name"))
    return rejected_lines(parse_lines(lines, RAW_FLOW_SCHEMA, RAW_FLOWS))


def rebuild_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from ingestion to baselines and summarize the resulting splits."""
    build = Build(spark, scratch_path(spark, "build"))
    build.run(*_read_ingest_inputs(spark, data_dir))
    return build.summary()


def _read_ingest_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("expected_files", "file_deliveries")
    ]


def _ingest(
    spark: SparkSession, data_dir: str, raw_dir: str, force: bool = False
) -> DataFrame:
    report_dir = scratch_path(spark, "ingest")
    return ingest(
        *_read_ingest_inputs(spark, data_dir), raw_dir, report_dir, force=force
    )


def _read_fetched_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deliveries with non-null content."""
    deliveries = read_table(spark, data_dir, "file_deliveries")
    return deliveries.filter(F.col("content").isNotNull()).drop("fetched_at")
