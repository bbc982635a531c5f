"""Bounded-width one-hot encoding: infrequent levels and those over the limit share one bucket."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.defaults import BUCKET_NAME, MAX_INDICATORS, MIN_LEVEL_ROWS, SPLITS
from flowsieve.functions.columns import explode_rows, column
from flowsieve.functions.metrics import total
from flowsieve.functions.values import fill_missing_level
from flowsieve.operators.reshape import unpivot_levels
from flowsieve.operators.running import number_rows
from flowsieve.sources.scratch import checkpoint


class Vocabulary(NamedTuple):
    """A column's retained levels in code-point order, and whether it has an infrequent bucket."""

    column_name: str
    kept: list[str]
    has_bucket: bool

    @property
    def features(self) -> list[str]:
        """Indicator names: the retained levels, then the infrequent bucket if there is one."""
        levels = [*self.kept, BUCKET_NAME] if self.has_bucket else self.kept
        return [f"{self.column_name}_{level}" for level in levels]

    def feature(self) -> Column:
        """Return the name of a row's active indicator; null for an unseen level with no bucket."""
        return F.get(F.lit(self.features).cast("array<string>"), self.slot())

    def slot(self) -> Column:
        """Return the index of a row's level in `kept`, or `len(kept)` for any other level."""
        levels = F.lit(self.kept).cast("array<string>")
        index = (
            F.array_position(levels, fill_missing_level(column(self.column_name))) - 1
        )
        return F.pmod(index, F.lit(len(self.kept) + 1)).cast("int")


@dataclass(frozen=True)
class InfrequentLevelPolicy:
    """Retains levels by minimum row count and frequency rank, reserving a slot for the bucket."""

    min_rows: int = MIN_LEVEL_ROWS
    max_indicators: int = MAX_INDICATORS

    def fit(self, counts: DataFrame, columns: Sequence[str]) -> list[Vocabulary]:
        """Build each column's vocabulary from its `level_counts`.

        Only the top `max_indicators` levels of a column are needed, and Spark applies that limit
        within each task before the shuffle.
        """
        top_levels = (
            counts.withColumn(
                "position",
                F.row_number().over(
                    Window.partitionBy("column_name").orderBy(_frequency_order())
                ),
            )
            .filter(F.col("position") <= self.max_indicators)
            .select("column_name", F.when(self._keeps(), F.col("level")).alias("kept"))
            .collect()
        )
        levels = {name: set() for name in columns}
        for name, level in top_levels:
            levels[name].add(level)
        return [
            Vocabulary(n, sorted(levels[n] - {None}), None in levels[n])
            for n in columns
        ]

    def explain(self, counts: DataFrame) -> DataFrame:
        """Annotate `level_counts` with each level's rank, `kept` flag and output feature."""
        suffix = F.when(self._keeps(), F.col("level")).otherwise(BUCKET_NAME)
        return number_rows(
            counts, ["column_name"], _frequency_order(), "position"
        ).withColumns(
            {"kept": self._keeps(), "feature": F.concat_ws("_", "column_name", suffix)}
        )

    def coverage(self, splits: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Count the rows with retained, infrequent and unseen levels per split and column."""
        counts = checkpoint(
            unpivot_levels(splits, columns, "split")
            .groupBy("column_name", fill_missing_level(F.col("level")).alias("level"))
            .agg(*(F.count_if(F.col("split") == s).alias(f"{s}_rows") for s in SPLITS))
        )
        is_unseen = F.col("train_rows") == 0
        is_retained = F.lit(False)
        for name, levels, _ in self.fit(counts.filter(~is_unseen), columns):
            is_retained |= (F.col("column_name") == name) & F.col("level").isin(levels)
        return (
            counts.select(
                "*",
                explode_rows(
                    {"split": s, "n_rows": F.col(f"{s}_rows")} for s in SPLITS
                ),
            )
            .filter("n_rows > 0")
            .groupBy("split", "column_name")
            .agg(
                total("n_rows", is_retained).alias("kept_rows"),
                total("n_rows", ~is_retained & ~is_unseen).alias("folded_rows"),
                total("n_rows", is_unseen).alias("unseen_rows"),
                F.count_if(is_unseen).alias("unseen_levels"),
            )
        )

    def _keeps(self) -> Column:
        return (F.col("train_rows") >= self.min_rows) & (
            F.col("position") < self.max_indicators
        )


def level_counts(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count `train_rows` per level using exact matching, with null as a separate level."""
    return (
        unpivot_levels(train, columns)
        .groupBy("column_name", fill_missing_level(F.col("level")).alias("level"))
        .agg(F.count("*").alias("train_rows"))
    )


def _frequency_order() -> list[Column]:
    return [F.desc("train_rows"), F.desc("level")]
