"""A blocked Bloom filter of hold-out patterns, for teams without access to the hold-out set.

The filter is a table of 256-bit blocks, and all bits for a pattern fall in one block. It can
therefore be built with an aggregation and probed with a join, and never has to fit on one machine.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import digest, quoted
from flowsieve.operators.joins import balanced_join
from flowsieve.operators.twins import predictor_types, require_types
from flowsieve.roles import ColumnRoles
from flowsieve.sources.folders import VersionedFolder, read_json, write_json

# 16 bits per row and 8 bits set per pattern give a false positive rate of about 0.1%.
_ROWS_PER_BLOCK = 16
_WORDS = [f"word_{n}" for n in range(4)]
_BLOCKS_SCHEMA = ", ".join(f"{name} bigint" for name in ["block", *_WORDS])


@dataclass(frozen=True)
class HoldoutBloomFilter:
    """Bloom filter that flags rows whose predictors match a hold-out row.

    Uses about two bytes per hold-out row, with no false negatives and few false positives.
    """

    blocks: DataFrame
    n_blocks: int
    predictor_types: dict[str, str]

    @classmethod
    def build(cls, holdout: DataFrame, roles: ColumnRoles) -> HoldoutBloomFilter:
        """Build the filter from a cleaned hold-out set."""
        types = predictor_types(holdout, roles)
        n_blocks = holdout.count() // _ROWS_PER_BLOCK + 1
        blocks = (
            _assign_bloom_blocks(holdout, list(types), n_blocks)
            .groupBy("block")
            .agg(
                *(
                    F.bit_or(mask).alias(word)
                    for word, mask in _build_bit_masks().items()
                )
            )
        )
        return cls(blocks, n_blocks, types)

    def save(self, folder: str) -> None:
        spark = self.blocks.sparkSession
        metadata = {"n_blocks": self.n_blocks, "predictor_types": self.predictor_types}
        with VersionedFolder(spark, folder).publish() as path:
            self.blocks.write.parquet(f"{path}/blocks")
            write_json(spark, f"{path}/layout.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> HoldoutBloomFilter:
        path = VersionedFolder(spark, folder).latest()
        blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")
        return cls(blocks, **read_json(spark, f"{path}/layout.json"))

    def screen(self, df: DataFrame, roles: ColumnRoles) -> DataFrame:
        """Return each cleaned row's id and target, with `suspect` marking possible hold-out matches."""
        require_types(df, self.predictor_types)
        passthrough = [quoted(roles.row_id), quoted(roles.target)]
        probes = _assign_bloom_blocks(
            df, list(self.predictor_types), self.n_blocks, *passthrough
        )
        might_contain = reduce(
            and_,
            (
                F.col(w).bitwiseAND(mask) == mask
                for w, mask in _build_bit_masks().items()
            ),
        )
        return balanced_join(
            probes, self.blocks, "block", [roles.row_id], "left"
        ).select(*passthrough, F.coalesce(might_contain, F.lit(False)).alias("suspect"))


def _assign_bloom_blocks(
    df: DataFrame, predictors: list[str], n_blocks: int, *passthrough: str
) -> DataFrame:
    """Compute each row's `block` and the hash (`bits`) that selects its bit positions within it."""
    return df.select(*passthrough, digest(predictors).alias("bits")).select(
        *passthrough,
        F.pmod("bits", F.lit(n_blocks)).alias("block"),
        F.xxhash64("bits").alias("bits"),
    )


def _build_bit_masks() -> dict[str, Column]:
    """Build a mask for each word in a block from two bit positions, each given by six hash bits."""
    bit_sql = "shiftleft(1L, CAST(shiftright(bits, {}) & 63 AS int))".format
    return {
        word: F.expr(f"{bit_sql(12 * n)} | {bit_sql(12 * n + 6)}")
        for n, word in enumerate(_WORDS)
    }
