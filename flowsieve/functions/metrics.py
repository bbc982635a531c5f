"""Classification metrics as expressions over confusion counts. Label 1 is the positive class."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum `amount` over rows matching the optional condition, returning 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if where is None else F.when(where, amount)), F.lit(0)
    )


class ConfusionMatrix(NamedTuple):
    """Binary confusion matrix counts and their derived metrics."""

    tp: Column
    fp: Column
    fn: Column
    tn: Column

    @classmethod
    def counting(cls, label: Column, prediction: Column) -> ConfusionMatrix:
        """Build the matrix as aggregate expressions over labels and predictions."""
        outcomes = [(1, 1), (0, 1), (1, 0), (0, 0)]
        return cls(*(F.count_if((label == y) & (prediction == p)) for y, p in outcomes))

    @classmethod
    def of_constant(
        cls, prediction: Column | int, n_attacks: Column, n_normal: Column
    ) -> ConfusionMatrix:
        """Build the matrix for a constant 0/1 prediction from attack and normal row counts."""
        negative = 1 - prediction
        return cls(
            n_attacks * prediction,
            n_normal * prediction,
            n_attacks * negative,
            n_normal * negative,
        )

    @classmethod
    def from_columns(cls) -> ConfusionMatrix:
        """Build the matrix from existing `tp`, `fp`, `fn` and `tn` columns."""
        return cls(*map(F.col, cls._fields))

    @property
    def n_rows(self) -> Column:
        return self.tp + self.fp + self.fn + self.tn

    @property
    def attacks(self) -> Column:
        return self.tp + self.fn

    @property
    def accuracy(self) -> Column:
        return safe_divide(self.tp + self.tn, self.n_rows)

    @property
    def precision(self) -> Column:
        return safe_divide(self.tp, self.tp + self.fp)

    @property
    def recall(self) -> Column:
        return safe_divide(self.tp, self.attacks)

    @property
    def f1(self) -> Column:
        return safe_divide(2 * self.tp, 2 * self.tp + self.fp + self.fn)

    @property
    def pr_auc(self) -> Column:
        """Average precision using 0/1 predictions as scores, which gives a two-step PR curve."""
        recall = self.recall
        return recall * self.precision + (1 - recall) * safe_divide(
            self.attacks, self.n_rows
        )

    def columns(self, *names: str) -> list[Column]:
        """Return the requested counts and metrics as aliased columns."""
        return [getattr(self, name).alias(name) for name in names]


CONFUSION_CELLS = ConfusionMatrix._fields
METRIC_NAMES = ("accuracy", "precision", "recall", "f1")
