"""Validate and fingerprint raw files. Checks count physical lines and never parse the rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.file_text import (
    fingerprint,
    first_line,
    count_lines_after_header,
)
from flowsieve.operators.joins import salted_join
from flowsieve.sources.raw_folder import RawFolder
from flowsieve.sources.scratch import checkpoint


@dataclass(frozen=True)
class HeaderRule:
    """Expected prefix, suffix and column count of a valid header line."""

    prefix: str
    suffix: str
    n_columns: int

    def columns_ok(self, header: Column) -> Column:
        return F.size(F.split(header, ",")) == self.n_columns

    def names_ok(self, header: Column) -> Column:
        return header.startswith(self.prefix) & header.endswith(self.suffix)


# Leading column names, trailing column names and column count of a raw flow file.
FLOW_HEADER = HeaderRule("id,dur,proto,service,state", "attack_cat,label", 45)


def inspect_contents(files: DataFrame, rule: HeaderRule) -> DataFrame:
    """Add the `sha256` and data line count (`sound_rows`) of each `content`.

    `sound_rows` is null if the header is invalid.
    """
    content = F.col("content")
    header = F.col("_header")
    has_valid_header = rule.columns_ok(header) & rule.names_ok(header)
    return (
        files.withColumn("_header", first_line(content))
        .withColumn(
            "sound_rows", F.when(has_valid_header, count_lines_after_header(content))
        )
        .withColumn("sha256", F.sha2(content, 256))
        .drop("_header")
    )


def inspect_folder(folder: RawFolder, rule: HeaderRule) -> DataFrame:
    """Return `sha256` and `sound_rows` per `file_name` in a folder, as in `inspect_contents`.

    Files can be of any size and may be compressed. `stored_sha256` is the hash of the bytes as
    stored, and is the only value computed for a corrupt file (one with `damage` set).
    """
    has_valid_header = rule.columns_ok(F.col("header")) & rule.names_ok(F.col("header"))
    return folder.digests().select(
        "file_name",
        F.when(has_valid_header, _data_row_count()).alias("sound_rows"),
        F.col("content_sha256").alias("sha256"),
        F.col("sha256").alias("stored_sha256"),
        "damage",
    )


def is_valid() -> Column:
    """Check that an inspected file has a valid header and a row count equal to `expected_rows`."""
    return F.coalesce(F.col("sound_rows") == F.col("expected_rows"), F.lit(False))


def check_folder(
    expected_files: DataFrame, folder: str, rule: HeaderRule = FLOW_HEADER
) -> DataFrame:
    """Return a validation result for each file that is expected or present in the folder.

    Missing files and corrupt files (failed decompression or invalid UTF-8) do not raise. A corrupt
    file is reported as present with null `data_rows`, fails every check, and has the reason in
    `damage`.
    """
    actual_files = (
        RawFolder(expected_files.sparkSession, folder)
        .outlines()
        .select(
            "file_name",
            F.when(F.col("damage").isNull(), _data_row_count()).alias("data_rows"),
            rule.columns_ok(F.col("header")).alias("columns_ok"),
            rule.names_ok(F.col("header")).alias("header_ok"),
            "damage",
        )
    )
    return (
        expected_files.select("file_name", "expected_rows")
        .join(actual_files, "file_name", "full")
        .selectExpr(
            "file_name",
            "expected_rows IS NOT NULL AS listed",
            "data_rows IS NOT NULL OR damage IS NOT NULL AS present",
            "damage",
            "data_rows",
            "columns_ok",
            "header_ok",
            "data_rows = expected_rows AS rows_ok",
        )
        .fillna(False)
        .withColumn("valid", F.expr("columns_ok AND header_ok AND rows_ok"))
    )


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Replace `content` with its `n_bytes`, `fingerprint` and `sha256`, dropping null contents."""
    return (
        files.filter(F.col("content").isNotNull())
        .withColumn("n_bytes", F.octet_length("content").cast("long"))
        .withColumn("sha256", F.sha2("content", 256))
        .withColumn("fingerprint", fingerprint("sha256"))
        .drop("content")
    )


def fingerprint_folder(folder: RawFolder) -> DataFrame:
    """Return the size, fingerprint and SHA-256 of each file as stored, including corrupt files."""
    short_hash = fingerprint("sha256").alias("fingerprint")
    return folder.hashes().select("file_name", "n_bytes", short_hash, "sha256")


def trace_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's fingerprint and the id of the first delivery with the same content."""
    fingerprints = checkpoint(
        fingerprint_files(deliveries.select("delivery_id", "file_name", "content"))
    )
    first_deliveries = fingerprints.groupBy("sha256").agg(
        F.min("delivery_id").alias("first_delivery_id")
    )
    return salted_join(fingerprints, first_deliveries, "sha256", ["delivery_id"]).drop(
        "sha256"
    )


def _data_row_count() -> Column:
    return F.greatest(F.col("n_lines") - 1, F.lit(0))
