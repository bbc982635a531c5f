"""Prevent data leakage by removing training rows that overlap with the hold-out.

A training row overlaps if its pattern (predictor values) also occurs in the hold-out, regardless of
label. A model could inflate its score by memorizing such rows, so they are removed from train; the
hold-out is never modified. All operators in this module expect cleaned tables.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import column, digest, as_struct, quoted
from flowsieve.operators.duplicates import (
    PATTERN,
    deduplicate,
    pack_pattern,
    get_record_key,
    unpack_pattern,
)
from flowsieve.operators.joins import (
    BROADCAST_BYTES,
    fits_broadcast,
    salted_join,
    materialize_for_joins,
    wide_key_join,
)
from flowsieve.operators.short_keys import replace_with_hash_key
from flowsieve.roles import ColumnRoles
from flowsieve.session import get_input_bytes

_DIGEST, _RECORD = "_pattern_digest", "_record"


def remove_overlapping_rows(
    train: DataFrame, holdout: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Return the rows of `train`, including duplicates, whose pattern is not in the hold-out."""
    rows, patterns = _align_pattern_types(train, holdout, roles)
    predictors = holdout.selectExpr(*map(quoted, roles.predictors(train)))
    # Check the file size first to avoid scanning inputs that are already too large to broadcast.
    if get_input_bytes(holdout) <= BROADCAST_BYTES and fits_broadcast(predictors):
        marked = wide_key_join(rows, F.broadcast(patterns), PATTERN, "left")
    else:
        marked = salted_join(rows, patterns, PATTERN, [roles.row_id], "left")
    # Spark would push an anti join below the cleaning step and rerun that step in every comparison.
    return unpack_pattern(drop_marked_overlap(marked), train.columns)


def deduplicate_and_mark_overlap(
    train: DataFrame, holdout: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Return the distinct records of `train` with `copies` and `twin_id` columns."""
    return mark_holdout_overlap(deduplicate(train, roles), holdout, roles)


def mark_holdout_overlap(
    records: DataFrame, holdout: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Add `twin_id`, the lowest hold-out row ID with the same pattern, to deduplicated records.

    Both sides are deduplicated, so the join key is not skewed.
    """
    marked = wide_key_join(
        *_align_pattern_types(records, holdout, roles), PATTERN, "left"
    )
    return unpack_pattern(marked, [*records.columns, "twin_id"])


def build_overlap_filter(
    template_df: DataFrame, holdout: DataFrame, roles: ColumnRoles
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that drops hold-out overlap from deduplicated records.

    The records must have the same columns as `template_df`. The hold-out patterns are materialized
    up front so that calls do not shuffle or sort them again.
    """
    patterns = materialize_for_joins(
        _align_pattern_types(template_df, holdout, roles)[1], PATTERN
    )

    def drop_overlap(records: DataFrame) -> DataFrame:
        rows, _ = _align_pattern_types(records, holdout, roles)
        marked = wide_key_join(rows, patterns, PATTERN, "left")
        return unpack_pattern(drop_marked_overlap(marked), records.columns)

    return drop_overlap


def drop_marked_overlap(marked: DataFrame) -> DataFrame:
    """Keep the records with no hold-out match and drop the `twin_id` column."""
    return marked.filter(F.col("twin_id").isNull()).drop("twin_id")


def classify_training_rows(
    train: DataFrame, holdout: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Classify each training row as kept, duplicate or overlap, with the matching row IDs."""
    predictors = roles.predictors(train)
    train, holdout = replace_with_hash_key(
        train.selectExpr(*map(quoted, [roles.row_id, *roles.record(train)])),
        holdout.selectExpr(*map(quoted, [roles.row_id, *predictors])),
        predictors,
    )
    rows, patterns = _align_pattern_types(train, holdout, roles)
    row_id = column(roles.row_id)
    rows = rows.select(row_id, as_struct(get_record_key(train, roles)).alias(_RECORD))
    first_ids = rows.groupBy(_RECORD).agg(F.min(row_id).alias("first_id"))
    match_ids = wide_key_join(
        first_ids.withColumn(PATTERN, F.col(_RECORD)[PATTERN]),
        patterns,
        PATTERN,
        "left",
    ).selectExpr(_RECORD, "first_id", "twin_id AS test_id")
    status = (
        F.when(F.col("first_id") != row_id, "duplicate")
        .when(F.col("test_id").isNotNull(), "overlap")
        .otherwise("kept")
    )
    return salted_join(rows, match_ids, _RECORD, [roles.row_id], "left").select(
        row_id, status.alias("fate"), "first_id", "test_id"
    )


def prefilter_for_batch(
    batch: DataFrame, roles: ColumnRoles, *tables: DataFrame
) -> list[DataFrame]:
    """Filter large `tables` to rows whose pattern hash occurs in a materialized or cached `batch`.

    An incremental job still scans the large tables but shuffles very few of their rows. If the
    batch has too many hashes to broadcast, the tables are returned unfiltered.
    """
    types = predictor_types(batch, roles)
    for table in tables:
        require_types(table, types)
    pattern_digest = digest(types)
    digests = batch.select(pattern_digest.alias(_DIGEST))
    if not fits_broadcast(digests):
        return list(tables)
    join_condition = pattern_digest == F.col(_DIGEST)
    return [
        table.join(F.broadcast(digests), join_condition, "left_semi")
        for table in tables
    ]


def predictor_types(df: DataFrame, roles: ColumnRoles) -> dict[str, str]:
    """Return the data type of each predictor, in column order."""
    types = dict(df.dtypes)
    return {name: types[name] for name in roles.predictors(df)}


def require_types(df: DataFrame, expected_types: Mapping[str, str]) -> None:
    """Raise `ValueError` unless `df` has the expected column types.

    Equal values of different types hash differently, so overlap would go undetected.
    """
    if mismatches := sorted(expected_types.items() - set(df.dtypes)):
        raise ValueError(f"both tables must have the same types; expected {mismatches}")


def _align_pattern_types(
    train: DataFrame, holdout: DataFrame, roles: ColumnRoles
) -> tuple[DataFrame, DataFrame]:
    """Return packed training rows and distinct hold-out patterns, cast to a common pattern type."""
    train_rows = pack_pattern(train, roles)
    holdout_rows = holdout.select(
        quoted(roles.row_id), as_struct(roles.predictors(train)).alias(PATTERN)
    )
    common_type = (
        train_rows.select(PATTERN)
        .union(holdout_rows.select(PATTERN))
        .schema[0]
        .dataType
    )
    train_rows, holdout_rows = (
        df.withColumn(PATTERN, F.col(PATTERN).cast(common_type))
        for df in (train_rows, holdout_rows)
    )
    return train_rows, holdout_rows.groupBy(PATTERN).agg(
        F.min(column(roles.row_id)).alias("twin_id")
    )
