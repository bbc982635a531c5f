"""Deterministic train and validation splits that never shuffle the rows."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flowsieve.defaults import REPORT_DECIMALS, SEED, VAL_FRACTION
from flowsieve.functions.columns import column, alias_columns
from flowsieve.functions.draws import random_bits, random_fraction
from flowsieve.operators.order_statistics import GroupOrderStatistics

# Default limit; more classes than this suggest that the wrong target column was specified.
MAX_CLASSES = 100


def get_training_rows(splits: DataFrame) -> DataFrame:
    """Return the train split, the only rows that may be used for fitting."""
    return splits.filter(F.col("split") == "train")


def get_evaluation_rows(splits: DataFrame) -> DataFrame:
    """Return the val and test splits."""
    return splits.filter(F.col("split").isin("val", "test"))


def count_rows_by_class(
    df: DataFrame, target: str, max_classes: int = MAX_CLASSES
) -> dict:
    """Count the rows in each class, raising on null labels or more than `max_classes` classes."""
    class_counts = dict(df.groupBy(column(target)).count().take(max_classes + 1))
    if None in class_counts or len(class_counts) > max_classes:
        raise ValueError(
            f"{target} must have no nulls and at most {max_classes} classes"
        )
    return class_counts


def compute_train_quotas(
    class_counts: Mapping, val_fraction: float = VAL_FRACTION
) -> dict:
    """Compute the number of training rows per class using the largest remainder method.

    The total train size and each class's proportional share of it are rounded down. Leftover rows
    go to the classes with the largest remainders, with ties broken in favor of the smaller label.
    """
    if not 0 < val_fraction < 1:
        raise ValueError("val_fraction must lie between 0 and 1")
    n_rows = sum(class_counts.values())
    n_train = math.floor((1 - Fraction(str(val_fraction))) * n_rows)
    shares = {
        label: Fraction(n_train * count, n_rows or 1)
        for label, count in class_counts.items()
    }
    quotas = {label: math.floor(share) for label, share in shares.items()}
    labels_by_remainder = sorted(
        shares, key=lambda label: (quotas[label] - shares[label], label)
    )
    for label in labels_by_remainder[: n_train - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    target: str,
    key: Column,
    val_fraction: float = VAL_FRACTION,
    seed: int = SEED,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Add a `split` column that assigns each class's exact quota to train and the rest to val.

    Each row gets a pseudorandom value derived from its `key`, which must be unique. Per-class
    cutoffs are computed from the key and label alone, so assigning rows is a simple projection.
    The driver holds one histogram per class, so more than `max_classes` classes raise an error.
    """
    quotas = compute_train_quotas(
        count_rows_by_class(df, target, max_classes), val_fraction
    )
    cutoff_ranks = {label: [quota - 1] for label, quota in quotas.items() if quota}
    label = column(target)
    random_value = random_bits(key, seed, "split")

    random_df = df.select(*alias_columns(group=label, value=random_value))
    # The values are uniformly distributed, so their top 12 bits give evenly sized buckets.
    order_stats = GroupOrderStatistics(
        random_df, [*cutoff_ranks], "bigint", lambda n: F.shiftright(n, 52)
    )
    cutoffs = [
        cutoff
        for by_rank in order_stats.values_at(cutoff_ranks).values()
        for cutoff in by_rank.values()
    ]
    labels = F.lit([*cutoff_ranks]).cast(ArrayType(random_df.schema["group"].dataType))
    cutoff = F.try_element_at(
        F.map_from_arrays(labels, F.lit(cutoffs).cast("array<bigint>")), label
    )
    return df.withColumn(
        "split", F.when(random_value <= cutoff, "train").otherwise("val")
    )


def stable_split(
    df: DataFrame, key: Column, val_fraction: float = VAL_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `split` based on each row's key; sizes are approximate, but assignments never change."""
    in_val = random_fraction(key, seed, "split") < val_fraction
    return df.withColumn("split", F.when(in_val, "val").otherwise("train"))


def compute_split_balance(splits: DataFrame, target: str) -> DataFrame:
    """Compute the row count and class proportions of each split."""
    n_rows = F.count("*")
    normal, attacks = (F.count_if(column(target) == label) for label in (0, 1))
    return splits.groupBy("split").agg(
        *alias_columns(
            n_rows=n_rows,
            attacks=attacks,
            normal_share=F.round(normal / n_rows, REPORT_DECIMALS),
            attack_share=F.round(attacks / n_rows, REPORT_DECIMALS),
        )
    )
