"""Ingest delivered files into the raw folder, leaving each expected file either valid or absent.

`expected` has `file_name`, `src` and `expected_rows`. `deliveries` has one row per fetch, with
`delivery_id`, `file_name` and `content`. Contents are read once for validation and again to write
the selected deliveries; all intermediate steps use only hashes and counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import alias_columns
from flowsieve.functions.file_text import fingerprint
from flowsieve.operators.file_checks import (
    FLOW_HEADER,
    HeaderRule,
    inspect_contents,
    inspect_folder,
    is_valid,
)
from flowsieve.operators.joins import balanced_join, broadcast_if_small
from flowsieve.session import run_concurrently
from flowsieve.sources.folders import VersionedFolder, make_folder
from flowsieve.sources.raw_folder import RawFolder, place_files
from flowsieve.sources.scratch import checkpoint
from flowsieve.sources.tables import write_report

_DELIVERY_COLUMNS = ["delivery_id", "file_name", "content"]
_NEEDS_WRITE = "sha256 IS NOT NULL AND NOT sha256 <=> held_sha256"


def ingest(
    expected: DataFrame,
    deliveries: DataFrame,
    raw_dir: str,
    report_dir: str,
    rule: HeaderRule = FLOW_HEADER,
    force: bool = False,
) -> DataFrame:
    """Update the raw folder and report each expected file as ok, failed or missing.

    By default, existing valid files are kept, and all others, including corrupt ones, are written
    from their first valid delivery. The report counts the deliveries `rejected` before that one
    and `skipped` after it. With `force`, every file is updated to its latest delivery, or removed
    if that delivery is invalid or absent; the report includes `action` and `old_fingerprint`.
    """
    files, fetches = _inspect_files_and_deliveries(expected, deliveries, raw_dir, rule)
    files = files.drop("stored_sha256", "damage")
    plan = checkpoint(
        _join_latest_delivery(files, fetches)
        if force
        else _join_first_valid_delivery(files, fetches)
    )
    place_files(_get_file_changes(plan, deliveries), raw_dir)

    status = F.when(F.col("sha256").isNotNull(), "ok").when(
        F.col("delivered"), "failed"
    )
    report = _add_refresh_details(plan) if force else _add_fetch_counts(plan, fetches)
    report = report.withColumns(
        {"status": status.otherwise("missing"), "fingerprint": fingerprint("sha256")}
    ).drop("expected_rows", "held_sha256", "sha256", "delivered")
    return _publish_report(report, report_dir)


def heal(
    expected: DataFrame,
    deliveries: DataFrame,
    raw_dir: str,
    report_dir: str,
    rule: HeaderRule = FLOW_HEADER,
    compression: str | None = "gzip",
) -> DataFrame:
    """Validate the contents of every expected file and restore any that are missing or invalid.

    In the report, `found` is absent, unreadable (with the reason in `damage`), invalid or valid,
    and `found_fingerprint` identifies the stored bytes. Valid files are `kept` unchanged. The rest
    are written from their first valid delivery with the given compression, and marked `healed` once
    read back and verified. Any remaining files are marked `failed` and removed from use.
    `delivery_id` and `fingerprint` describe the uncompressed content in use after the repair.
    """
    files, fetches = _inspect_files_and_deliveries(expected, deliveries, raw_dir, rule)
    plan = checkpoint(_join_first_valid_delivery(files, fetches))
    place_files(_get_file_changes(plan, deliveries), raw_dir, compression)

    is_kept = F.col("held_sha256").isNotNull()
    written_files = plan.filter(_NEEDS_WRITE)
    written_state = _get_folder_state(
        written_files.select("file_name", "src", "expected_rows"), raw_dir, rule
    )
    written_state = written_state.selectExpr(
        "file_name", "held_sha256 AS landed_sha256"
    )
    is_repaired = F.col("landed_sha256").eqNullSafe(F.col("sha256")) & F.expr(
        _NEEDS_WRITE
    )
    results = checkpoint(plan.join(written_state, "file_name", "left"))
    failed_writes = results.filter(F.expr(_NEEDS_WRITE) & ~is_repaired)
    place_files(failed_writes.withColumn("content", F.lit(None)), raw_dir)

    initial_status = (
        F.when(F.col("stored_sha256").isNull(), "absent")
        .when(F.col("damage").isNotNull(), "unreadable")
        .when(is_kept, "valid")
        .otherwise("invalid")
    )
    report = results.select(
        "file_name",
        "src",
        "damage",
        *alias_columns(
            found=initial_status,
            found_fingerprint=fingerprint("stored_sha256"),
            action=F.when(is_kept, "kept")
            .when(is_repaired, "healed")
            .otherwise("failed"),
            delivery_id=F.when(is_kept | is_repaired, F.col("delivery_id")),
            fingerprint=F.when(is_kept | is_repaired, fingerprint("sha256")),
        ),
    )
    return _publish_report(report, report_dir)


def _publish_report(report: DataFrame, report_dir: str) -> DataFrame:
    with VersionedFolder(report.sparkSession, report_dir).publish() as path:
        return write_report(report, f"{path}/files")


def _inspect_files_and_deliveries(
    expected: DataFrame, deliveries: DataFrame, raw_dir: str, rule: HeaderRule
) -> list[DataFrame]:
    """Inspect the expected files in the folder and all deliveries concurrently."""
    make_folder(expected.sparkSession, raw_dir)
    return run_concurrently(
        expected.sparkSession,
        lambda: checkpoint(_get_folder_state(expected, raw_dir, rule)),
        lambda: checkpoint(
            inspect_contents(deliveries.select(_DELIVERY_COLUMNS), rule).drop("content")
        ),
    )


def _get_folder_state(expected: DataFrame, raw_dir: str, rule: HeaderRule) -> DataFrame:
    """Return the expected files, with `held_sha256` set where the folder has a valid copy."""
    folder = RawFolder(
        expected.sparkSession, raw_dir, listed=expected.select("file_name")
    )
    return expected.join(inspect_folder(folder, rule), "file_name", "left").select(
        "file_name",
        "src",
        "expected_rows",
        F.when(is_valid(), F.col("sha256")).alias("held_sha256"),
        "stored_sha256",
        "damage",
    )


def _join_first_valid_delivery(files: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add each file's target `sha256` and the ID of the first valid delivery with that hash."""
    is_eligible = is_valid() & (F.coalesce("held_sha256", "sha256") == F.col("sha256"))
    first_valid = (
        balanced_join(fetches, files, "file_name", ["delivery_id"])
        .filter(is_eligible)
        .groupBy("file_name")
        .agg(F.min(F.struct("delivery_id", "sha256")).alias("first"))
    )
    return files.join(first_valid, "file_name", "left").select(
        *files.columns,
        "first.delivery_id",
        F.coalesce("held_sha256", "first.sha256").alias("sha256"),
    )


def _join_latest_delivery(files: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add each file's latest delivery, and its `sha256` if it is valid."""
    latest = (
        fetches.groupBy("file_name")
        .agg(F.max(F.struct("delivery_id", "sound_rows", "sha256")).alias("latest"))
        .select("file_name", "latest.*")
    )
    return files.join(latest, "file_name", "left").select(
        *files.columns,
        "delivery_id",
        F.when(is_valid(), F.col("sha256")).alias("sha256"),
    )


def _get_file_changes(plan: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the deliveries to write, plus a row with null `content` for each file to remove."""
    selected_ids = broadcast_if_small(plan.filter(_NEEDS_WRITE).select("delivery_id"))
    to_remove = plan.filter("sha256 IS NULL").select("file_name")
    to_write = deliveries.select(_DELIVERY_COLUMNS).join(
        selected_ids, "delivery_id", "left_semi"
    )
    return to_write.unionByName(to_remove, allowMissingColumns=True)


def _add_fetch_counts(plan: DataFrame, fetches: DataFrame) -> DataFrame:
    accepted_ids = plan.selectExpr("file_name", "delivery_id AS landed_id")
    counts = (
        balanced_join(fetches, accepted_ids, "file_name", ["delivery_id"])
        .groupBy("file_name")
        .agg(
            F.expr(
                "count_if(landed_id IS NULL OR delivery_id < landed_id) AS rejected"
            ),
            F.expr("count_if(delivery_id > landed_id) AS skipped"),
            F.lit(True).alias("delivered"),
        )
    )
    undelivered_defaults = {"rejected": 0, "skipped": 0, "delivered": False}
    return plan.join(counts, "file_name", "left").fillna(undelivered_defaults)


def _add_refresh_details(plan: DataFrame) -> DataFrame:
    is_delivered = F.col("delivery_id").isNotNull()
    action = (
        F.when(~is_delivered, "missing")
        .when(F.col("sha256").isNull(), "failed")
        .when(F.col("sha256") == F.col("held_sha256"), "unchanged")
        .otherwise("replaced")
    )
    return plan.withColumns(
        {
            "delivered": is_delivered,
            "action": action,
            "old_fingerprint": fingerprint("held_sha256"),
        }
    )
