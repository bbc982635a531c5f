"""Median imputation and robust scaling, both resistant to outliers such as huge byte counts."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import double_sql, quoted
from flowsieve.operators.order_statistics import OrderStatistics
from flowsieve.sources.tables import create_small_df

STATS_SCHEMA = (
    "column_name string, present bigint, missing bigint, "
    "median double, q1 double, q3 double, scale double"
)
_QUARTILES = (0.25, 0.75)


class NumericStats(NamedTuple):
    """Training statistics for one column. Quartiles are computed after median imputation."""

    present: int
    missing: int
    median: float
    q1: float
    q3: float
    scale: float


def fit_numeric(
    train: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> dict[str, NumericStats]:
    """Compute statistics for each column that has at least one non-missing value.

    Quantiles use linear interpolation and are exact unless `rank_error` is nonzero. The imputed
    column is never materialized: imputed medians sort to the middle, so every other rank maps to
    a rank among the non-missing values.
    """
    order_stats = OrderStatistics(train, columns)
    ranks = {
        name: _QuantileRanks(order_stats.present[name], order_stats.missing[name])
        for name in columns
        if order_stats.present[name]
    }
    values = order_stats.values_at(
        {name: r.needed() for name, r in ranks.items()}, rank_error
    )
    return {name: ranks[name].stats(values[name]) for name in ranks}


class _QuantileRanks(NamedTuple):
    """Ranks of a column's median and post-imputation quartiles among its non-missing values."""

    present: int
    missing: int

    def middle(self) -> tuple[int, int]:
        return (self.present - 1) // 2, self.present // 2

    def around(self, quantile: float) -> tuple[int | None, int | None, float]:
        """Return the bounding ranks (None for an imputed median) and the interpolation fraction."""
        position = quantile * (self.present + self.missing - 1)
        lower = math.floor(position)
        upper = math.ceil(position)
        return (
            self._before_filling(lower),
            self._before_filling(upper),
            position - lower,
        )

    def needed(self) -> set[int]:
        ranks = {rank for quantile in _QUARTILES for rank in self.around(quantile)[:2]}
        return (ranks | set(self.middle())) - {None}

    def stats(self, values: Mapping[int, float]) -> NumericStats:
        median = sum(values[rank] / 2 for rank in self.middle())
        quartiles = []
        for lower_rank, upper_rank, fraction in map(self.around, _QUARTILES):
            low = values.get(lower_rank, median)
            high = values.get(upper_rank, median)
            quartiles.append(low + (high - low) * fraction)
        q1, q3 = quartiles
        return NumericStats(
            self.present, self.missing, median, q1, q3, (q3 - q1) or 1.0
        )

    def _before_filling(self, rank: int) -> int | None:
        imputed_start = self.present // 2
        if rank < imputed_start:
            return rank
        return rank - self.missing if rank >= imputed_start + self.missing else None


def stats_table(spark: SparkSession, stats: Mapping[str, NumericStats]) -> DataFrame:
    """Return the statistics as a DataFrame with one row per column."""
    return create_small_df(
        spark, [(name, *values) for name, values in stats.items()], STATS_SCHEMA
    )


def imputed_sql(name: str, stats: Mapping[str, NumericStats]) -> str:
    """Return SQL for the median-imputed column as a double; null if it had no training values."""
    if name not in stats:
        return "CAST(NULL AS double)"
    value = quoted(name)
    median = double_sql(stats[name].median)
    return f"IF({value} IS NULL, {median}, nanvl(double({value}), {median}))"


def scaled_sql(name: str, stats: Mapping[str, NumericStats]) -> str:
    """Return SQL that centres the imputed column on its median and scales it by its IQR."""
    if name not in stats:
        return imputed_sql(name, stats)
    median = double_sql(stats[name].median)
    divisor = double_sql(stats[name].scale)
    return f"({imputed_sql(name, stats)} - {median}) / {divisor}"


def impute(
    df: DataFrame, columns: Sequence[str], stats: Mapping[str, NumericStats]
) -> DataFrame:
    """Replace nulls and NaN in the columns with their fitted medians."""
    return df.withColumns({name: F.expr(imputed_sql(name, stats)) for name in columns})


def scale(
    df: DataFrame, columns: Sequence[str], stats: Mapping[str, NumericStats]
) -> DataFrame:
    """Impute the columns, centre them on their medians and divide by their fitted scales."""
    return df.withColumns({name: F.expr(scaled_sql(name, stats)) for name in columns})
