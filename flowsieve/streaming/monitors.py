"""Streaming aggregations that monitor the live feed and model outputs.

No watermark is set, so rows that arrive days late still update their time window, and
redelivered rows are still deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.defaults import LEAK_THRESHOLDS
from flowsieve.features.ordinal import LevelCodes
from flowsieve.functions.columns import column, alias_columns
from flowsieve.functions.metrics import CONFUSION_CELLS
from flowsieve.operators.cleaning import clean
from flowsieve.operators.evaluation import join_ground_truth, compute_confusion_metrics
from flowsieve.operators.leaks import sweep_thresholds
from flowsieve.operators.resends import deduplicate_by_key
from flowsieve.roles import RAW_FLOWS, ColumnRoles
from flowsieve.sources.scratch import checkpoint, checkpoint_by
from flowsieve.streaming.jobs import StreamJob, upsert_into_table

_HOUR, _DAY = 3_600, 86_400


def hourly_class_balance(
    feed: DataFrame, out_dir: str, roles: ColumnRoles = RAW_FLOWS
) -> StreamJob:
    """Count flows by label per UTC hour, along with those received after the hour ended."""
    hour = _time_bucket(_event_time(), _HOUR)
    label = F.col("label")
    flows = feed.select(
        column(roles.row_id),
        column(roles.target).alias("label"),
        F.timestamp_seconds(hour * _HOUR).alias("hour_start"),
        (_time_bucket(F.col("received_at"), _HOUR) > hour).alias("late"),
    )
    normal_count = F.count_if(label == 0)
    attack_count = F.count_if(label == 1)
    aggregations = alias_columns(
        n_rows=F.count("*"),
        normal=normal_count,
        attacks=attack_count,
        unlabelled=F.count_if(label.isNull()),
        attack_share=F.try_divide(attack_count, normal_count + attack_count),
        late_rows=F.count_if("late"),
    )
    hourly_stats = (
        deduplicate_by_key(flows, [roles.row_id])
        .groupBy("hour_start")
        .agg(*aggregations)
    )
    return upsert_into_table(hourly_stats, out_dir, ["hour_start"])


def daily_leak_rules(
    feed: DataFrame,
    out_dir: str,
    roles: ColumnRoles = RAW_FLOWS,
    thresholds: Sequence[float] = LEAK_THRESHOLDS,
) -> StreamJob:
    """Track how accurately thresholds on the first leakage column predict the label per UTC day."""
    leak_column = roles.leaks[0]
    day = F.date_from_unix_date(_time_bucket(_event_time(), _DAY).cast("int"))
    flows = feed.select(
        column(roles.row_id),
        column(leak_column),
        column(roles.target),
        day.alias("day"),
    )
    flows = deduplicate_by_key(
        flows.filter(column(roles.target).isNotNull()), [roles.row_id]
    )
    threshold_metrics = sweep_thresholds(
        flows, leak_column, roles.target, thresholds, by=["day"]
    )
    daily_metrics = threshold_metrics.select(
        "day", "threshold", "n_rows", "correct", "accuracy"
    )
    return upsert_into_table(daily_metrics, out_dir, ["day", "threshold"])


def unseen_levels(
    feed: DataFrame,
    level_codes: LevelCodes,
    out_dir: str,
    roles: ColumnRoles = RAW_FLOWS,
) -> StreamJob:
    """Track categorical levels unseen at fit time, with flow counts and first and last arrival.

    Frequent levels are filtered out first to keep the state small. The lookup that separates
    unseen levels from rare ones runs after aggregation, once hot keys are reduced to one row.
    """
    passthrough_columns = column(roles.row_id), "received_at"
    candidates = level_codes.doubtful_cells(
        clean(feed, roles), roles.categories(feed), *passthrough_columns
    )
    level_stats = (
        deduplicate_by_key(candidates, [roles.row_id, "column_name"])
        .groupBy("column_name", "level")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    return upsert_into_table(
        level_stats, out_dir, ["column_name", "level"], level_codes.unseen
    )


def model_metrics(
    predictions: DataFrame, ground_truth: DataFrame, out_dir: str
) -> StreamJob:
    """Track cumulative precision, recall, F1 and flow coverage per run and split.

    The ground truth is partitioned and sorted by `flow_id` once, so no micro-batch repeats that.
    """
    ground_truth = checkpoint_by(
        ground_truth.select("flow_id", "split", "label"), "flow_id"
    )
    split_sizes = checkpoint(
        ground_truth.groupBy("split").agg(F.count("*").alias("split_rows"))
    )
    key_columns = ["run_id", "split"]

    def add_coverage(updated_metrics: DataFrame) -> DataFrame:
        return updated_metrics.join(split_sizes, "split").selectExpr(
            *key_columns,
            *CONFUSION_CELLS,
            "precision",
            "recall",
            "f1",
            "n_rows / split_rows AS coverage",
        )

    metrics = compute_confusion_metrics(
        join_ground_truth(predictions, ground_truth, "prediction"), key_columns
    )
    return upsert_into_table(metrics, out_dir, key_columns, add_coverage)


def _event_time() -> Column:
    """Return a flow's end time, falling back to the time it was received."""
    return F.coalesce("captured_at", "received_at")


def _time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the bucket index since the epoch, independent of the session time zone."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)
