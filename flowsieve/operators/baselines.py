"""Baseline classifiers that ignore the predictors and that any real model should outperform."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.defaults import REPORT_DECIMALS, SEED
from flowsieve.functions.columns import explode_rows, column, digest
from flowsieve.functions.draws import random_fraction
from flowsieve.functions.metrics import METRIC_NAMES, ConfusionMatrix
from flowsieve.operators.splitting import (
    count_rows_by_class,
    get_evaluation_rows,
    get_training_rows,
)
from flowsieve.roles import ColumnRoles

STRATEGIES = ("majority", "stratified")
METRICS = (*METRIC_NAMES, "pr_auc")

_COPIES_AT_ONCE = 1 << 16


class ClassPrior(NamedTuple):
    """Class counts of the training split, the only state a baseline needs."""

    normal: int
    attacks: int

    @classmethod
    def fit(cls, splits_df: DataFrame, target: str) -> ClassPrior:
        class_counts = count_rows_by_class(get_training_rows(splits_df), target)
        return cls(class_counts.get(0, 0), class_counts.get(1, 0))

    @property
    def majority(self) -> int:
        """The majority class label, or 0 on a tie."""
        return int(self.attacks > self.normal)

    @property
    def attack_share(self) -> float:
        return self.attacks / (self.attacks + self.normal) if self.attacks else 0.0

    def majority_outcome(self, n_rows: Column, n_attacks: Column) -> ConfusionMatrix:
        """Return the confusion matrix for always predicting the majority class."""
        return ConfusionMatrix.of_constant(self.majority, n_attacks, n_rows - n_attacks)


def predict_baselines(
    splits_df: DataFrame, roles: ColumnRoles, seed: int = SEED, shared_ids: bool = False
) -> DataFrame:
    """Return majority-class and stratified random predictions for the validation and test rows.

    Both use the training class prior, and the random draw is keyed on the row id. Set `shared_ids`
    if rows from separate files can have the same id. Such rows are then numbered within each id, at
    the cost of shuffling a few columns, so that each gets an independent draw.
    """
    prior = ClassPrior.fit(splits_df, roles.target)
    key = column(roles.row_id)
    eval_df = get_evaluation_rows(splits_df).select(
        key, "split", column(roles.target).alias("label")
    )
    if shared_ids:
        key = digest([*eval_df.columns, "_copy"])
        eval_df = _number_duplicates(eval_df)
    stratified_prediction = random_fraction(key, seed, "baseline") < prior.attack_share
    return eval_df.select(
        column(roles.row_id),
        "split",
        "label",
        F.lit(prior.majority).alias("majority_prediction"),
        stratified_prediction.cast("int").alias("stratified_prediction"),
    )


def compute_baseline_metrics(
    splits_df: DataFrame, roles: ColumnRoles, seed: int = SEED, shared_ids: bool = False
) -> DataFrame:
    """Compute val and test counts and rounded metrics per strategy, using predictions as scores."""
    predictions = (
        {"strategy": s, "prediction": F.col(f"{s}_prediction")} for s in STRATEGIES
    )
    confusion = ConfusionMatrix.counting(F.col("label"), F.col("prediction"))
    return (
        predict_baselines(splits_df, roles, seed, shared_ids)
        .select("split", "label", explode_rows(predictions))
        .groupBy("strategy", "split")
        .agg(
            *confusion.columns("n_rows", "attacks", "tp", "fp"),
            *(
                F.round(getattr(confusion, name), REPORT_DECIMALS).alias(name)
                for name in METRICS
            ),
        )
    )


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Number duplicate rows in `_copy`, using count and explode to avoid a ranking window."""
    count, first = F.col("_count"), F.col("_first")
    last = F.least(first + _COPIES_AT_ONCE - 1, count)
    return (
        df.groupBy(*map(column, df.columns))
        .agg(F.count("*").alias("_count"))
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(1), count, F.lit(_COPIES_AT_ONCE)))
        )
        .hint("rebalance")
        .withColumn("_copy", F.explode(F.sequence(first, last)))
    )
