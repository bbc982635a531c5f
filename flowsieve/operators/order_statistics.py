"""Compute exact order statistics for many columns without sorting or shuffling the values.

The first pass builds a histogram of each column on a fixed logarithmic grid. The counts locate the
interval containing each requested rank, and each later pass refines only those intervals, by about
1000x. Only histograms are shuffled and collected, and the grid bounds their size for any row count.
"""

from bisect import bisect_right
from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flowsieve.operators.reshape import numeric_cells
from flowsieve.sources.scratch import checkpoint
from flowsieve.sources.tables import create_small_df

# Each pass splits an interval into SLICES buckets, or into one bucket per distinct value if it has
# at most LISTED_ROWS rows.
SLICES = 1024
LISTED_ROWS = 2048

# Offset that keeps logarithms positive; the smallest double has a logarithm of about -744.
_LOG_SHIFT = 750


def magnitude_bucket(value: Column, steps: int = 24) -> Column:
    """Return a non-decreasing, log-scale bucket index with `steps` buckets per factor of e."""
    magnitude = F.floor((F.ln(F.abs(value.cast("double"))) + _LOG_SHIFT) * steps)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).when(value == 0, 0)


class _Interval(NamedTuple):
    """A range of `size` sorted column values from `low` to `high`, starting at rank `start`."""

    name: str
    start: int
    size: int
    low: float
    high: float


class OrderStatistics:
    """Look up values by rank using histograms of columns cast to `double` or `bigint`.

    A custom `bucket_fn` must be non-decreasing and map values to a bounded set of bucket indices.

    Attributes:
        present: The number of values per column that are neither null nor NaN.
        missing: The number of null or NaN values per column.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        kind: str = "double",
        bucket_fn: Callable[[Column], Column] = magnitude_bucket,
    ):
        self._df, self._kind = df, kind
        histograms = _collect_histograms(
            self._cells(columns), "position", bucket_fn(F.col("value"))
        )
        self._grid = {}
        self.present = {}
        self.missing = {}
        for position, name in enumerate(columns):
            buckets = histograms.get(position, [])
            self._grid[name] = _build_intervals(name, 0, buckets)
            self.present[name] = sum(interval.size for interval in self._grid[name])
            self.missing[name] = sum(size for low, _, size in buckets if low is None)

    def values_at(
        self, ranks: Mapping[str, Collection[int]], rank_error: float = 0.0
    ) -> dict[str, dict[int, float]]:
        """Return each column's values at the given zero-based ranks, ignoring nulls and NaN.

        `rank_error` is the allowed relative rank error; a nonzero value can save passes.
        """
        rank_intervals = {
            (name, rank): _find_interval(self._grid[name], rank)
            for name, column_ranks in ranks.items()
            for rank in column_ranks
        }

        def get_unresolved_intervals() -> list[_Interval]:
            return sorted(
                interval
                for interval in set(rank_intervals.values())
                if interval.low < interval.high
                and interval.size > rank_error * self.present[interval.name]
            )

        columns = sorted({interval.name for interval in get_unresolved_intervals()})
        cells = self._cells(columns)
        if not rank_error and any(
            interval.size > LISTED_ROWS for interval in get_unresolved_intervals()
        ):
            # Checkpoint the few remaining candidate values, since several passes will reuse them.
            candidates = self._cells_inside(cells, columns, get_unresolved_intervals())
            cells = checkpoint(candidates.groupBy("position", "value").count())
        while intervals := get_unresolved_intervals():
            candidates = self._cells_inside(cells, columns, intervals)
            histograms = _collect_histograms(
                candidates, "interval", _refine_bucket(self._kind)
            )
            subintervals = {
                interval: _build_intervals(
                    interval.name, interval.start, histograms[index]
                )
                for index, interval in enumerate(intervals)
            }
            for (name, rank), interval in rank_intervals.items():
                if interval in subintervals:
                    rank_intervals[name, rank] = _find_interval(
                        subintervals[interval], rank
                    )
        return {
            name: {rank: rank_intervals[name, rank].low for rank in ranks[name]}
            for name in ranks
        }

    def _cells(self, columns: Sequence[str]) -> DataFrame:
        return numeric_cells(
            self._df, columns, F.lit(1).alias("count"), kind=self._kind
        )

    def _cells_inside(
        self, cells: DataFrame, columns: list[str], intervals: list[_Interval]
    ) -> DataFrame:
        """Filter cells to the given intervals. There is at most one interval per requested rank."""
        bounds = create_small_df(
            cells.sparkSession,
            [
                (n, columns.index(i.name), i.size, i.low, i.high)
                for n, i in enumerate(intervals)
            ],
            f"interval int, position int, size bigint, low {self._kind}, high {self._kind}",
        )
        in_bounds = F.col("value").between(F.col("low"), F.col("high"))
        return cells.join(F.broadcast(bounds), "position").filter(in_bounds)


class GroupOrderStatistics(OrderStatistics):
    """Order statistics for a (`group`, `value`) table, treating each listed group as a column."""

    def _cells(self, columns: Sequence) -> DataFrame:
        groups = F.lit(list(columns)).cast(ArrayType(self._df.schema["group"].dataType))
        position = (
            (F.array_position(groups, F.col("group")) - 1).cast("int").alias("position")
        )
        return self._df.select(position, "value", F.lit(1).alias("count")).filter(
            "position >= 0"
        )


def _refine_bucket(kind: str) -> Column:
    """Bucket by exact value in small intervals, and by equal-width slice otherwise."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    slice_index = F.floor((value - low) / (high - low) * SLICES).cast(kind)
    return F.when(F.col("size") <= LISTED_ROWS, value).otherwise(slice_index)


def _collect_histograms(
    cells: DataFrame, key: str, bucket: Column
) -> dict[int, list[tuple]]:
    """Collect (low, high, size) for every non-empty bucket, grouped by key."""
    table = (
        cells.groupBy(key, bucket.alias("bucket"))
        .agg(F.min("value"), F.max("value"), F.sum("count"))
        .drop("bucket")
        .toArrow()
        .sort_by(key)
    )
    rows = zip(*(values.to_pylist() for values in table.columns), strict=True)
    return {
        group_key: [row[1:] for row in group]
        for group_key, group in groupby(rows, itemgetter(0))
    }


def _build_intervals(name: str, start: int, buckets: list[tuple]) -> list[_Interval]:
    intervals = []
    for low, high, size in sorted(
        bucket for bucket in buckets if bucket[0] is not None
    ):
        intervals.append(_Interval(name, start, size, low, high))
        start += size
    return intervals


def _find_interval(intervals: list[_Interval], rank: int) -> _Interval:
    return intervals[
        bisect_right(intervals, rank, key=lambda interval: interval.start) - 1
    ]
