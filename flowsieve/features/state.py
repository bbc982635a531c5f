"""State fitted on the train split. It is per column, so all transformers can share one fit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.features.numeric import NumericStats, fit_numeric, stats_table
from flowsieve.features.one_hot import InfrequentLevelPolicy, Vocabulary, level_counts
from flowsieve.features.ordinal import LevelCodes
from flowsieve.roles import ColumnRoles
from flowsieve.session import run_concurrently


@dataclass(frozen=True)
class FittedState:
    """Medians, scales, vocabularies and level codes fitted on one training table.

    Attributes:
        numbers: All numeric predictors in table order.
        leaks: Leakage columns, which the primary transformers exclude.
        stats: Statistics for the numeric predictors with at least one training value.
        vocabularies: The one-hot vocabulary of each categorical predictor.
        codes: The ordinal codes of all categorical levels.
    """

    numbers: list[str]
    leaks: list[str]
    stats: dict[str, NumericStats]
    vocabularies: list[Vocabulary]
    codes: LevelCodes

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        roles: ColumnRoles,
        level_policy: InfrequentLevelPolicy = InfrequentLevelPolicy(),
        rank_error: float = 0.0,
    ) -> FittedState:
        """Fit on cleaned training rows. A nonzero `rank_error` allows approximate quantiles."""
        numeric_columns = roles.numbers(train)
        categorical_columns = roles.categories(train)

        def fit_levels() -> tuple[list[Vocabulary], LevelCodes]:
            codes = LevelCodes.fit(level_counts(train, categorical_columns))
            return level_policy.fit(codes.table, categorical_columns), codes

        stats, (vocabularies, codes) = run_concurrently(
            train.sparkSession,
            lambda: fit_numeric(train, numeric_columns, rank_error),
            fit_levels,
        )
        return cls(numeric_columns, list(roles.leaks), stats, vocabularies, codes)

    def as_table(self) -> DataFrame:
        """Return the fitted parameters as rows of `column_name`, `kind`, `level` and `value`."""
        levels = self.codes.table.withColumn(
            "count", F.col("train_rows").cast("double")
        )
        stats = stats_table(levels.sparkSession, self.stats).withColumn(
            "level", F.lit("")
        )
        keys = ["column_name", "level"]
        return (
            stats.unpivot(keys, ["median", "scale"], "kind", "value")
            .unionByName(levels.unpivot(keys, ["count", "code"], "kind", "value"))
            .select("column_name", "kind", "level", "value")
        )
