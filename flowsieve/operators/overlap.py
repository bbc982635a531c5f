"""Measure the overlap between datasets and its effect on test scores.

The tables are unioned and counted per record or pattern, so no audit needs to join them, and a
pattern with millions of duplicates on both sides is a single row after the first aggregation.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.defaults import SPLITS
from flowsieve.functions.columns import explode_rows, column, alias_columns
from flowsieve.functions.metrics import CONFUSION_CELLS, ConfusionMatrix, total
from flowsieve.operators.cleaning import clean, nan_to_null, get_passthrough_predictors
from flowsieve.operators.duplicates import PATTERN, group_by_record, pack_pattern
from flowsieve.operators.reshape import union_with_source
from flowsieve.operators.short_keys import replace_with_hash_key
from flowsieve.roles import ColumnRoles
from flowsieve.sources.tables import create_small_df


def count_records(
    train: DataFrame, test: DataFrame, roles: ColumnRoles, *extra_aggs: Column
) -> DataFrame:
    """Return each distinct record with its `in_train` and `in_test` counts and any `extra_aggs`."""
    count_aggs = (
        F.count_if(F.col("src") == src).alias(f"in_{src}") for src in ("train", "test")
    )
    return group_by_record(
        nan_to_null(union_with_source(train=train, test=test)), roles
    ).agg(*count_aggs, *extra_aggs)


def count_record_overlap(
    train: DataFrame, test: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Return one row counting each table's rows that also occur in the other, ignoring row ids."""
    return count_records(train, test, roles).agg(
        *alias_columns(**_build_overlap_aggs("in_train"))
    )


def reconcile_overlap(
    train: DataFrame, test: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Compute the overlap of two raw tables under each definition, from audit to preparation."""
    train, test = (
        nan_to_null(df.drop(roles.row_id, *roles.ignored)) for df in (train, test)
    )
    # Every definition compares these columns the same way, so they can share one hash key.
    train, test = replace_with_hash_key(
        train, test, get_passthrough_predictors(train, roles)
    )
    raw_overlap = count_record_overlap(train, test, roles).select(
        F.lit("raw_record").alias("definition"), "*"
    )
    record_aggs = _build_overlap_aggs("in_train")
    pattern_counts = (
        count_records(clean(train, roles), clean(test, roles), roles)
        .groupBy(PATTERN)
        .agg(
            *alias_columns(**record_aggs),
            F.count_if(F.col("in_train") > 0).alias("train_records"),
            F.sum("in_train").alias("in_train"),
            F.sum("in_test").alias("in_test"),
        )
    )
    definitions = {
        "clean_record": {name: total(name) for name in record_aggs},
        "clean_pattern": _build_overlap_aggs("in_train"),
        "dedup_pattern": _build_overlap_aggs("train_records"),
    }
    return raw_overlap.unionByName(
        pattern_counts.select(
            explode_rows(
                {"definition": name, **aggs} for name, aggs in definitions.items()
            )
        )
    )


def find_most_repeated_patterns(
    train: DataFrame, test: DataFrame, roles: ColumnRoles, top_n: int = 20
) -> DataFrame:
    """Return the most frequent training patterns with their attack and test row counts."""
    sort_order = [F.desc("train_rows"), F.asc("first_id")]
    return (
        _count_classes_by_pattern(train, test, roles)
        .select(
            "first_id",
            *(F.col(PATTERN)[name].alias(name) for name in roles.categories(train)),
            F.expr("train_0 + train_1 AS train_rows"),
            F.expr("train_1 AS attacks"),
            F.expr("test_0 + test_1 AS test_rows"),
        )
        .filter("train_rows > 0")
        .orderBy(*sort_order)
        .limit(top_n)
        .select(F.row_number().over(Window.orderBy(*sort_order)).alias("position"), "*")
    )


def score_memorization_baseline(
    train: DataFrame, test: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Evaluate a lookup of training patterns on `test`, falling back to the majority label."""
    is_seen = F.expr("train_0 + train_1 > 0")
    predicts_attack = F.expr("train_1 > train_0")
    seen_matrix = ConfusionMatrix(
        tp=total("test_1", predicts_attack),
        fp=total("test_0", predicts_attack),
        fn=total("test_1", is_seen & ~predicts_attack),
        tn=total("test_0", is_seen & ~predicts_attack),
    )
    majority_label = (total("train_1") > total("train_0")).cast("long")
    unseen_matrix = ConfusionMatrix.of_constant(
        majority_label, total("test_1", ~is_seen), total("test_0", ~is_seen)
    )
    overall_matrix = ConfusionMatrix(
        *(a + b for a, b in zip(seen_matrix, unseen_matrix, strict=True))
    )
    subsets = {"seen": seen_matrix, "unseen": unseen_matrix, "all": overall_matrix}
    return (
        _count_classes_by_pattern(train, test, roles)
        .select(
            explode_rows(
                {"subset": name, **matrix._asdict()} for name, matrix in subsets.items()
            )
        )
        .select(
            "subset",
            *ConfusionMatrix.from_columns().columns(
                "n_rows", *CONFUSION_CELLS, "accuracy", "f1"
            ),
        )
    )


def compute_split_leakage(splits: DataFrame, roles: ColumnRoles) -> DataFrame:
    """For each ordered split pair, count rows of the first with a duplicate pattern in the second."""
    pattern_counts = (
        pack_pattern(nan_to_null(splits), roles)
        .groupBy(PATTERN)
        .agg(*_build_class_count_aggs("split", SPLITS, roles))
    )
    pairs = list(product(SPLITS, SPLITS))
    stack_args = ", ".join(
        f"'{split}', '{other}', {split}_0, {split}_1, {other}_0, {other}_1"
        for split, other in pairs
    )
    n_rows = F.expr("own_0 + own_1")
    has_duplicate = F.expr("other_0 + other_1 > IF(split = other_split, 1, 0)")
    n_conflicting = F.expr("IF(other_1 > 0, own_0, 0) + IF(other_0 > 0, own_1, 0)")
    leakage_counts = (
        pattern_counts.selectExpr(
            f"stack({len(pairs)}, {stack_args}) AS (split, other_split, own_0, own_1, other_0, other_1)"
        )
        .filter(n_rows > 0)
        .groupBy("split", "other_split")
        .agg(
            total(n_rows).alias("n_rows"),
            total(n_rows, has_duplicate).alias("twin_rows"),
            total(n_conflicting).alias("conflicting_rows"),
            F.count_if(has_duplicate).alias("shared_patterns"),
        )
    )
    pairs_df = create_small_df(
        splits.sparkSession, pairs, "split string, other_split string"
    )
    return pairs_df.join(leakage_counts, ["split", "other_split"], "left").fillna(0)


def _build_overlap_aggs(train_count_column: str) -> dict[str, Column]:
    """Build aggregate expressions over the keys present in both tables."""
    is_shared = F.expr("in_train > 0 AND in_test > 0")
    return {
        "train_rows": total(train_count_column, is_shared),
        "test_rows": total("in_test", is_shared),
        "shared_keys": F.count_if(is_shared),
    }


def _build_class_count_aggs(
    split_column: str, splits: tuple[str, ...], roles: ColumnRoles
) -> list[Column]:
    """Build aggregates named `<split>_<label>` that count each class in each split."""
    return [
        F.count_if(
            (F.col(split_column) == split) & (column(roles.target) == label)
        ).alias(f"{split}_{label}")
        for split, label in product(splits, (0, 1))
    ]


def _count_classes_by_pattern(
    train: DataFrame, test: DataFrame, roles: ColumnRoles
) -> DataFrame:
    first_id = F.min(F.when(F.col("src") == "train", column(roles.row_id)))
    return (
        pack_pattern(union_with_source(train=train, test=test), roles)
        .groupBy(PATTERN)
        .agg(
            first_id.alias("first_id"),
            *_build_class_count_aggs("src", ("train", "test"), roles),
        )
    )
