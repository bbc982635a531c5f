"""Count and compare categorical levels. Garbage values make cardinality grow with table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import alias_columns
from flowsieve.functions.values import fill_missing_level, normalize_category
from flowsieve.operators.reshape import (
    fill_missing_summaries,
    unpivot_levels,
    union_with_source,
)
from flowsieve.operators.running import add_running_totals


def count_levels(
    df: DataFrame, columns: Sequence[str], **conditions: Column
) -> DataFrame:
    """Count the rows matching each condition per column and normalized level, including null.

    Raw values are aggregated first, so normalization runs once per distinct value, not per row.
    """
    return (
        unpivot_levels(df, columns, *alias_columns(**conditions))
        .groupBy("column_name", "level")
        .agg(*(F.count_if(name).alias(name) for name in conditions))
        .groupBy("column_name", normalize_category(F.col("level")).alias("level"))
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )


def compare_levels(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return `train_rows` and `test_rows` counts for every normalized level in either table."""
    in_train = F.col("src") == "train"
    combined = union_with_source(train=train, test=test)
    return count_levels(combined, columns, train_rows=in_train, test_rows=~in_train)


def compute_category_drift(level_counts: DataFrame) -> DataFrame:
    """Label each level from `compare_levels` as present in train, test or both.

    Training levels are also numbered in code-point order.
    """
    in_train = F.col("train_rows") > 0
    in_test = F.col("test_rows") > 0
    presence = (
        F.when(~in_test, "train_only").when(in_train, "both").otherwise("test_only")
    )
    levels = _fill_missing_level(level_counts).withColumn("known", in_train.cast("int"))
    return add_running_totals(
        levels, ["column_name"], [F.asc("level")], ["known"]
    ).select(
        "column_name",
        "level",
        "train_rows",
        "test_rows",
        presence.alias("presence"),
        F.when(in_train, F.col("running_known")).alias("train_position"),
    )


def compute_category_cardinality(
    level_counts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count each table's total and exclusive levels per column, given `compare_levels` output."""
    in_train = F.col("train_rows") > 0
    in_test = F.col("test_rows") > 0
    cardinality = level_counts.groupBy("column_name").agg(
        F.count_if(in_train).alias("train_levels"),
        F.count_if(in_test).alias("test_levels"),
        F.count_if(~in_test).alias("train_only"),
        F.count_if(~in_train).alias("test_only"),
    )
    return fill_missing_summaries(cardinality, columns)


def sort_train_levels(level_counts: DataFrame) -> DataFrame:
    """Return the levels present in train, sorted by column and then in code-point order."""
    return (
        level_counts.filter("train_rows > 0")
        .select("column_name", "level", "train_rows")
        .orderBy("column_name", "level")
    )


def _fill_missing_level(level_counts: DataFrame) -> DataFrame:
    """Replace the null level from `count_levels` with the missing-value placeholder.

    If an existing level equals the placeholder, their counts are merged.
    """
    count_columns = [
        name for name in level_counts.columns if name not in ("column_name", "level")
    ]
    return level_counts.groupBy(
        "column_name", fill_missing_level(F.col("level")).alias("level")
    ).agg(*(F.sum(name).alias(name) for name in count_columns))
