"""Find and remove duplicate rows within a table.

Rows are compared by value using null-safe equality. Every operator is an aggregation, so heavily
duplicated records are combined map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from flowsieve.functions.columns import column, alias_columns, as_struct, quoted
from flowsieve.functions.metrics import safe_divide, total
from flowsieve.functions.values import fill_missing_level, normalize_category
from flowsieve.operators.cleaning import nan_to_null
from flowsieve.roles import ColumnRoles

PATTERN = "_pattern"


def pack_pattern(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Replace the predictors with a single `PATTERN` struct for use as a grouping or join key."""
    predictors = roles.predictors(df)
    return df.withColumn(PATTERN, as_struct(predictors)).drop(*predictors)


def unpack_pattern(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Flatten the struct created by `pack_pattern` and select `columns`."""
    return df.select("*", f"{PATTERN}.*").selectExpr(*map(quoted, columns))


def get_record_key(df: DataFrame, roles: ColumnRoles) -> list[str]:
    """Return the key columns of a packed record: `PATTERN`, annotations and target."""
    predictors = roles.predictors(df)
    return [PATTERN, *(name for name in roles.record(df) if name not in predictors)]


def group_by_record(df: DataFrame, roles: ColumnRoles) -> GroupedData:
    """Pack the predictors and group by the columns from `get_record_key`."""
    return pack_pattern(df, roles).groupBy(*map(quoted, get_record_key(df, roles)))


def deduplicate(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return one row per distinct record, with its minimum row id and row count (`copies`)."""
    records = group_by_record(df, roles).agg(
        F.min(column(roles.row_id)).alias(roles.row_id), F.count("*").alias("copies")
    )
    return unpack_pattern(records, [roles.row_id, *roles.record(df), "copies"])


def distinct_patterns(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return one row per distinct pattern, with its minimum row id, row count and attack count."""
    patterns = (
        pack_pattern(df, roles)
        .groupBy(PATTERN)
        .agg(
            F.min(column(roles.row_id)).alias("first_id"),
            F.count("*").alias("copies"),
            F.count_if(column(roles.target) == 1).alias("attacks"),
        )
    )
    return unpack_pattern(
        patterns, ["first_id", *roles.predictors(df), "copies", "attacks"]
    )


def duplicate_profile(df: DataFrame, roles: ColumnRoles, *by: Column) -> DataFrame:
    """Count duplicate records without cleaning, overall or grouped by record expressions."""
    groups = group_by_record(nan_to_null(df), roles).agg(F.count("*").alias("copies"))
    n_rows = total("copies")
    distinct_rows = F.count("*")
    return groups.groupBy(*by).agg(
        *alias_columns(
            n_rows=n_rows,
            distinct_rows=distinct_rows,
            surplus=n_rows - distinct_rows,
            surplus_share=safe_divide(n_rows - distinct_rows, n_rows),
            largest_group=F.max("copies"),
        )
    )


def duplicates_by_family(
    df: DataFrame, roles: ColumnRoles, annotation: str
) -> DataFrame:
    """Return the duplicate profile per `family`, the normalized value of `annotation`."""
    family = fill_missing_level(normalize_category(column(annotation)))
    return duplicate_profile(df, roles, family.alias("family"))


def find_label_conflicts(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Find patterns that have both labels and count their records after deduplication."""
    label = column(roles.target)
    return (
        group_by_record(df, roles)
        .agg(
            F.min(column(roles.row_id)).alias("first_id"), F.count("*").alias("copies")
        )
        .groupBy(PATTERN)
        .agg(
            F.min("first_id").alias("first_id"),
            total("copies", label == 0).alias("normal"),
            total("copies", label == 1).alias("attacks"),
            F.count("*").alias("records"),
        )
        .filter("normal > 0 AND attacks > 0")
        .drop(PATTERN)
    )
