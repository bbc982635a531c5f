"""Detect target leakage by scoring simple single-column rules against the label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.defaults import LEAK_THRESHOLDS
from flowsieve.functions.columns import column
from flowsieve.functions.metrics import safe_divide, total
from flowsieve.functions.values import threshold_rule
from flowsieve.operators.levels import count_levels, fill_missing_summaries


def sweep_thresholds(
    df: DataFrame,
    column_name: str,
    target: str,
    thresholds: Sequence[float] = LEAK_THRESHOLDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the accuracy of the rule "attack if column >= threshold" per group and threshold.

    `is_best` marks the first threshold with the highest accuracy, provided that it is above zero.
    Also supports streaming DataFrames.
    """
    outcomes = []
    for threshold in thresholds:
        prediction = threshold_rule(column(column_name), threshold)
        outcomes.append(
            F.struct(
                F.lit(threshold).alias("threshold"),
                F.count_if(prediction == 1).alias("flagged"),
                F.count_if(prediction == column(target)).alias("correct"),
            )
        )
    best_index = (
        F.array_position("outcomes.correct", F.array_max("outcomes.correct")) - 1
    )
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("n_rows"), F.array(*outcomes).alias("outcomes"))
        .select("*", F.posexplode("outcomes").alias("place", "outcome"))
        .select(
            *by,
            "n_rows",
            "outcome.*",
            safe_divide("outcome.correct", "n_rows").alias("accuracy"),
            ((F.col("place") == best_index) & (F.col("outcome.correct") > 0)).alias(
                "is_best"
            ),
        )
    )


def compute_level_purity(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Compute the accuracy of predicting each level's majority label, per string column."""
    levels = count_levels(
        df, columns, normal=column(target) == 0, attacks=column(target) == 1
    )
    n_rows = F.expr("normal + attacks")
    is_pure = F.expr("normal = 0 OR attacks = 0")
    n_correct = total(F.greatest("normal", "attacks"))
    summary = levels.groupBy("column_name").agg(
        F.count("*").alias("levels"),
        F.count_if(is_pure).alias("pure_levels"),
        total(n_rows, is_pure).alias("pure_rows"),
        n_correct.alias("correct"),
        safe_divide(n_correct, total(n_rows)).alias("accuracy"),
    )
    return fill_missing_summaries(summary, columns)
