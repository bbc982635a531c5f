"""Near-duplicate detection: find each hold-out row's nearest training row by Hamming distance.

Exact deduplication leaves rows that a model can still memorize: those that differ from a hold-out
row only in the leak columns, which the model never sees, or in one or two other predictors.

If the columns are split into k + 1 groups, two rows that differ in at most k columns are equal once
some k groups are masked. Each row is therefore hashed into one bucket per mask. A bucket with only
a few rows on one side is resolved by pairwise comparison. Other buckets are refined: their column
groups are halved and their rows are rebucketed under the finer masks. Once groups are single
columns, all training rows in a bucket are near duplicates and only the first is needed. No match is
missed, and the number of keys and comparisons per row is bounded however similar the rows are.

Buckets grow with the tables, so refinement must not require a shuffle at every level. Spark counts
the rows per bucket, filters out one-sided buckets and distributes the rest to tasks, which refine
them locally (`twin_buckets`). Only buckets too large for a single task are refined by Spark and
reshuffled.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import reduce
from itertools import chain, combinations, count, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from flowsieve.functions.columns import column, alias_columns, as_struct, quoted
from flowsieve.operators.joins import salted_join
from flowsieve.operators.reshape import union_with_source
from flowsieve.operators.twin_buckets import find_closest_pairs
from flowsieve.roles import ColumnRoles
from flowsieve.sources.scratch import checkpoint, staged_table

MAX_DISTANCE = 2

# A bucket is resolved by pairwise comparison if either side has at most this many rows.
_FEW_ROWS = 16
# Tasks process whole buckets in partitions of about `_PART_ROWS` rows. Buckets with more than
# `_BUCKET_ROWS` rows are too large for a single task.
_PART_ROWS = 25_000
_BUCKET_ROWS = 100_000
# Maximum number of 64-bit words in the bucket Bloom filter, which bounds its broadcast size.
_SCREEN_WORDS = 1 << 20


def near_twins(
    train: DataFrame,
    holdout: DataFrame,
    roles: ColumnRoles,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Match each cleaned hold-out row to its nearest row in `train`, breaking ties by lowest id.

    `distance` is the number of differing predictors, excluding leak columns; `differing` lists them
    in schema order. These, `train_id` and `train_label` are null if no training row is within
    `max_distance`. Matching ignores labels and uses null-safe equality.
    """
    if max_distance < 0:
        raise ValueError("a distance cannot be negative")
    names = roles.predictors(train, include_leaks=False)
    projection = alias_columns(
        id=column(roles.row_id), label=column(roles.target), pattern=as_struct(names)
    )
    rows = union_with_source(
        train=train.select(projection), test=holdout.select(projection)
    )
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged_table(df, "near-twins"))

        staged = materialize(
            rows.select("src", "pattern", F.struct("id", "label").alias("row"))
        )
        pairs = reduce(
            DataFrame.union,
            _generate_candidates(staged, names, max_distance, materialize),
        )
        best_matches = checkpoint(_closest(pairs, names, max_distance))
    return salted_join(
        rows.where("src = 'test'"), best_matches, "pattern", ["id"], "left"
    ).select(
        F.col("id").alias(roles.row_id),
        F.col("label").alias(roles.target),
        F.col("twin.other.id").alias("train_id"),
        F.col("twin.other.label").alias("train_label"),
        "twin.distance",
        "twin.differing",
    )


def generate_mask_levels(
    n_columns: int, max_distance: int
) -> Iterator[tuple[int, list[list[dict]]]]:
    """Yield each refinement level's number of column groups and its masks, grouped by parent mask.

    Column c belongs to group `c % n_groups`. A mask's parent is the first mask of the previous
    level that covers it.
    """
    parent_masks, n_parent_groups = [()], 0
    for level in count():
        n_groups = min((max_distance + 1) << level, n_columns)
        mask_sizes = (
            range(max_distance + 1) if n_groups == n_columns else [max_distance]
        )
        masks = [
            mask for size in mask_sizes for mask in combinations(range(n_groups), size)
        ]
        child_masks = defaultdict(list)
        for mask_id, mask in enumerate(masks):
            required_groups = (group % n_parent_groups for group in mask if level)
            parent_groups = islice(
                dict.fromkeys(chain(required_groups, range(n_parent_groups))),
                max_distance,
            )
            child_masks[tuple(sorted(parent_groups))].append(
                {"mask": mask_id, "groups": mask}
            )
        yield n_groups, [child_masks[mask] for mask in parent_masks]
        if n_groups == n_columns:
            return
        parent_masks, n_parent_groups = masks, n_groups


def _generate_candidates(
    rows: DataFrame,
    names: Sequence[str],
    max_distance: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield a few candidate training rows (`other`, `theirs`) per hold-out `pattern`.

    The candidates always include the nearest match within `max_distance`, if there is one.
    """
    pending = rows.withColumn("mask", F.lit(0))
    is_test = F.col("src") == "test"
    levels = list(generate_mask_levels(len(names), max_distance))
    for level, (n_groups, child_masks) in enumerate(levels):
        keys = _compute_bucket_keys(pending, names, n_groups, child_masks)
        bucket_sizes = keys.groupBy("bucket").agg(
            *alias_columns(size=F.count("*"), n_test=F.count_if(is_test))
        )
        shared_buckets = materialize(
            bucket_sizes.where("n_test > 0 AND n_test < size").drop("n_test")
        )
        n_keys, max_bucket_size = shared_buckets.agg(
            F.zeroifnull(F.sum("size")), F.max("size")
        ).first()
        large_buckets = shared_buckets.where(F.col("size") > _BUCKET_ROWS)
        small_bucket_rows = _apply_bloom_filter(keys, shared_buckets).join(
            F.broadcast(large_buckets), "bucket", "left_anti"
        )
        yield _match_within_partitions(
            small_bucket_rows, n_keys // _PART_ROWS + 1, levels[level:], max_distance
        )
        if not n_keys or max_bucket_size <= _BUCKET_ROWS:
            return

        large_bucket_rows = keys.join(F.broadcast(large_buckets), "bucket", "left_semi")
        if n_groups < len(names):
            duplicate_groups = large_bucket_rows.groupBy("src", "pattern", "mask")
            pending = materialize(duplicate_groups.agg(F.min("row").alias("row")))
        else:
            first_row = F.min(
                F.struct(*alias_columns(other=F.col("row"), theirs=F.col("pattern")))
            )
            first_train_rows = (
                large_bucket_rows.where(~is_test)
                .groupBy("bucket")
                .agg(first_row.alias("first"))
            )
            matched = large_bucket_rows.where(is_test).join(
                F.broadcast(materialize(first_train_rows)), "bucket"
            )
            yield matched.select("pattern", "first.*")


def _compute_bucket_keys(
    rows: DataFrame, names: Sequence[str], n_groups: int, child_masks: list[list[dict]]
) -> DataFrame:
    """Compute one bucket key per child of each row's `mask` by hashing the unmasked values."""
    column_hashes = [
        f"xxhash64({i}, pattern.{quoted(name)})" for i, name in enumerate(names)
    ]
    group_hashes = ", ".join(
        " ^ ".join(column_hashes[group::n_groups]) for group in range(n_groups)
    )
    masks_schema = "array<array<struct<mask: int, groups: array<int>>>>"
    masks = F.from_json(F.lit(json.dumps(child_masks)), masks_schema)[F.col("mask")]
    unmasked_hash = "aggregate(groups, whole, (rest, group) -> rest ^ hashes[group])"
    return (
        rows.withColumn(
            "hashes", F.expr(f"CAST(array({group_hashes}) AS array<bigint>)")
        )
        .withColumn(
            "whole", F.expr("aggregate(hashes, 0L, (done, hash) -> done ^ hash)")
        )
        .select("src", "row", "pattern", "hashes", "whole", F.inline(masks))
        .selectExpr("src", "row", "pattern", "mask", f"{unmasked_hash} AS bucket")
    )


def _apply_bloom_filter(keys: DataFrame, shared_buckets: DataFrame) -> DataFrame:
    """Filter `keys` without shuffling them, using a broadcast Bloom filter of `shared_buckets`.

    False positives increase as the filter saturates, which costs time but does not affect results.
    """
    word_index = F.pmod("bucket", F.lit(_SCREEN_WORDS))
    format_bit_sql = "shiftleft(1L, CAST(shiftright(bucket, {}) & 63 AS int))".format
    bitmask = F.expr(" | ".join(map(format_bit_sql, (40, 46, 52))))
    bloom_filter = shared_buckets.groupBy(word_index.alias("word")).agg(
        F.bit_or(bitmask).alias("bits")
    )
    conditions = [
        word_index == F.col("word"),
        F.col("bits").bitwiseAND(bitmask) == bitmask,
    ]
    return keys.join(F.broadcast(bloom_filter), conditions, "left_semi")


def _match_within_partitions(
    keys: DataFrame, n_partitions: int, levels: Sequence, max_distance: int
) -> DataFrame:
    """Partition rows by bucket and find each hold-out pattern's nearest match per partition."""
    pair_schema = keys.selectExpr("pattern", "row AS other", "pattern AS theirs").schema
    arrow_schema = to_arrow_schema(pair_schema)
    pairwise_threshold = _FEW_ROWS

    def match_partition(partition: pa.Table) -> pa.Table:
        return find_closest_pairs(
            partition, levels, max_distance, pairwise_threshold
        ).cast(arrow_schema)

    partitioned = keys.withColumn("part", F.pmod("bucket", F.lit(n_partitions))).drop(
        "bucket"
    )
    return partitioned.groupBy("part").applyInArrow(match_partition, pair_schema)


def _closest(pairs: DataFrame, names: Sequence[str], max_distance: int) -> DataFrame:
    """Compare candidates by value and return the nearest match (`twin`) per hold-out `pattern`."""

    def get_name_if_different(name: str) -> Column:
        return F.when(~F.col("pattern")[name].eqNullSafe(F.col("theirs")[name]), name)

    differing_columns = F.array_compact(
        F.array(*map(get_name_if_different, names)).cast("array<string>")
    )
    candidate = F.struct(F.size("differing").alias("distance"), "other", "differing")
    return (
        pairs.withColumn("differing", differing_columns)
        .groupBy("pattern")
        .agg(F.min(candidate).alias("twin"))
        .where(F.col("twin.distance") <= max_distance)
    )
