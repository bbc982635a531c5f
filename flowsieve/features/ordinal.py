"""Ordinal encoding for vocabularies of any size, applied by joining to a lookup table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.defaults import UNSEEN_CODE
from flowsieve.functions.columns import explode_rows, column, digest
from flowsieve.functions.values import fill_missing_level
from flowsieve.operators import joins
from flowsieve.operators.running import number_rows
from flowsieve.sources.scratch import checkpoint

CODES_SCHEMA = "column_name string, level string, train_rows bigint, code double"

# Maximum size at which a level of a large vocabulary can still be broadcast.
_COMMON_LEVEL_BYTES = 256
_LEVEL, _ROW = "_level", "_row"


@dataclass(frozen=True)
class LevelCodes:
    """Lookup table of all training levels, numbered from 0 in code-point order per column."""

    table: DataFrame

    @classmethod
    def fit(cls, counts: DataFrame) -> LevelCodes:
        """Assign ordinal codes to a table of `column_name`, `level` and `train_rows`."""
        numbered = number_rows(counts, ["column_name"], [F.asc("level")], "code")
        return cls(checkpoint(numbered.withColumn("code", F.col("code") - 1.0)))

    def encode(self, df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
        """Encode each column into its output column, using -1 for levels unseen in training.

        Small vocabularies are broadcast in full; for large ones, only frequent levels are
        broadcast. Only rows that match none of those frequent levels in a column are shuffled.
        """
        df = self._look_up_common(df, outputs)
        if large_columns := [name for name in outputs if name in self._large]:
            is_matched = reduce(
                and_,
                (
                    column(_lookup_column_name(name)).isNotNull()
                    for name in large_columns
                ),
            )
            df = df.filter(is_matched).unionByName(
                self._look_up_rare(df.filter(~is_matched), large_columns)
            )
        unseen_code = F.lit(UNSEEN_CODE)
        codes = {
            outputs[name]: F.coalesce(column(_lookup_column_name(name)), unseen_code)
            for name in outputs
        }
        return df.withColumns(codes).drop(*map(_lookup_column_name, outputs))

    def doubtful_cells(
        self, df: DataFrame, columns: Sequence[str], *passthrough: str | Column
    ) -> DataFrame:
        """Return `passthrough`, `column_name` and `level` for potentially unseen values.

        Avoids a shuffle, so the result includes rare levels of vocabularies too large to broadcast.
        """
        cells = explode_rows(
            {
                "column_name": name,
                "level": fill_missing_level(column(name)),
                "code": column(_lookup_column_name(name)),
            }
            for name in columns
        )
        cell_codes = self._look_up_common(df, columns).select(*passthrough, cells)
        return cell_codes.filter(F.col("code").isNull()).drop("code")

    def unseen(self, levels: DataFrame) -> DataFrame:
        """Filter the distinct levels from `doubtful_cells` to those unseen in training."""
        known_levels = self.table.filter(F.col("column_name").isin(*self._large))
        return levels.join(known_levels, ["column_name", "level"], "left_anti")

    def _look_up_common(self, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        for name in columns:
            lookup = F.broadcast(self._entries(name, self._broadcast_part(name)))
            df = df.join(
                lookup, fill_missing_level(column(name)) == F.col(_LEVEL), "left"
            ).drop(_LEVEL)
        return df

    @cached_property
    def _large(self) -> dict[str, int]:
        """Training row count for each column whose vocabulary exceeds the broadcast size limit."""
        sizes = self.table.groupBy("column_name").agg(
            F.sum("train_rows"), F.sum(joins.estimate_row_bytes(self.table))
        )
        return {
            name: n_rows
            for name, n_rows, size in sizes.collect()
            if size > joins.BROADCAST_BYTES
        }

    def _broadcast_part(self, name: str) -> Column:
        if name not in self._large:
            return F.lit(True)
        # At most `max_levels` levels can each account for 1 / max_levels of the rows.
        max_levels = joins.BROADCAST_BYTES // _COMMON_LEVEL_BYTES
        is_frequent = F.col("train_rows") * float(max_levels) >= self._large[name]
        return is_frequent & (
            joins.estimate_row_bytes(self.table) <= _COMMON_LEVEL_BYTES
        )

    def _look_up_rare(self, df: DataFrame, columns: list[str]) -> DataFrame:
        # An unseen level may be a hot key. Checkpointed row ids keep salts stable on task retries.
        if df.isStreaming:
            df = df.withColumn(_ROW, digest(df.columns))
        else:
            df = checkpoint(df.withColumn(_ROW, F.monotonically_increasing_id()))
        for name in columns:
            df = df.drop(_lookup_column_name(name)).withColumn(
                _LEVEL, fill_missing_level(column(name))
            )
            df = joins.salted_join(
                df, self._entries(name, F.lit(True)), _LEVEL, [_ROW], "left"
            )
        return df.drop(_LEVEL, _ROW)

    def _entries(self, name: str, condition: Column) -> DataFrame:
        return self.table.filter((F.col("column_name") == name) & condition).select(
            F.col("level").alias(_LEVEL), F.col("code").alias(_lookup_column_name(name))
        )


def _lookup_column_name(name: str) -> str:
    return f"_found_{name}"
