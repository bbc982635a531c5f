"""Deterministically shuffle a corpus into shards whose row counts differ by at most one.

Each row gets a global row number, a keyed Feistel network permutes those numbers, and the permuted
position determines the row's shard and its slot within that shard. The permutation is invertible,
so the row in any slot can be computed. Use a different seed for each epoch's ordering.

Every row is assigned a slot regardless of its text, including rows with null, duplicate or
non-integer ids. Ties on both id and text are broken by a hash of the other columns. Empty input
produces empty output. Existing columns with the same names as the added ones are overwritten; all
others are preserved.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import digest, alias_columns, as_struct
from flowsieve.llm.expressions import bind, integer_divide, record
from flowsieve.llm.steps import materialize_result
from flowsieve.sources.folders import VersionedFolder

IDENTITY_COLUMNS = ("doc_id", "text")

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers in `[0, size)`, determined by `seed`.

    The Feistel network's domain size is the smallest perfect square that covers this range.
    Out-of-range results are permuted again until they fall within it (cycle walking).
    """

    size: int
    seed: int = 0

    def forward(self, row_number: Column) -> Column:
        """Map a row number to its permuted position."""
        return self._walk(row_number.cast("long"), backward=False)

    def backward(self, position: Column) -> Column:
        """Map a permuted position back to its row number."""
        return self._walk(position.cast("long"), backward=True)

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def _walk(self, value: Column, backward: bool) -> Column:
        # Cycle walking visits each out-of-range value at most once, which bounds the iterations.
        iterations = F.sequence(F.lit(0), F.lit(self._side**2 - self.size))

        def step(current: Column, _: Column) -> Column:
            return F.when(current < self.size, current).otherwise(
                self._feistel(current, backward)
            )

        return bind(
            self._feistel(value, backward),
            lambda x: F.when(x < self.size, x).otherwise(
                F.aggregate(iterations, x, step)
            ),
        )

    def _feistel(self, value: Column, backward: bool) -> Column:
        def apply_round(halves: Column, round_key: Column) -> Column:
            left, right = halves["left"], halves["right"]
            offset = (
                F.xxhash64(F.lit(self.seed), round_key, left if backward else right)
                % self._side
            )
            if backward:
                return record(left=F.pmod(right - offset, self._side), right=left)
            return record(left=right, right=F.pmod(left + offset, self._side))

        round_keys = sorted(range(_FEISTEL_ROUNDS), reverse=backward)
        halves = record(
            left=integer_divide(value, self._side), right=value % self._side
        )
        return F.aggregate(
            F.lit(round_keys),
            halves,
            apply_round,
            lambda h: h["left"] * self._side + h["right"],
        )


def number_documents(
    docs: DataFrame, identity: Sequence[str] = IDENTITY_COLUMNS
) -> DataFrame:
    """Add a contiguous, zero-based `row_number` ordered by a hash of `identity`, in one shuffle.

    Rows are range-partitioned evenly, and large groups of identical rows can span partitions. The
    partitions are materialized, and only their sizes are broadcast.
    """
    row = as_struct(docs.drop("row_number").columns)
    serial = F.monotonically_increasing_id()
    sort_key = record(identity=digest(identity), tie=F.xxhash64(row.cast("string")))
    # Sort first so that rows get the same serial numbers when a task is retried.
    keyed = docs.select(*alias_columns(row=row, draw=sort_key)).sortWithinPartitions(
        "draw"
    )
    keyed = keyed.withColumn("serial", serial)
    ordered = keyed.repartitionByRange("draw", "serial").sortWithinPartitions("draw")
    # Range boundaries are sampled, so materialize to give both reads below the same partitioning.
    partitioned = materialize_result(
        ordered.select(
            "row", *alias_columns(block=F.spark_partition_id(), serial=serial)
        )
    )

    sizes = partitioned.groupBy("block").agg(
        *alias_columns(size=F.count("*"), first=F.min("serial"))
    )
    offset = (
        F.sum("size").over(Window.orderBy("block")) - F.col("size") - F.col("first")
    )
    with_offsets = partitioned.join(
        F.broadcast(sizes.select("block", offset.alias("shift"))), "block"
    )
    return with_offsets.selectExpr("row.*", "serial + shift AS row_number")


def assign_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    identity: Sequence[str] = IDENTITY_COLUMNS,
) -> DataFrame:
    """Add `row_number`, `shard` and `slot`, independently of how `docs` is partitioned.

    All columns are shuffled once. To assign shards without shuffling the text, replace it with a
    checksum column and list that column in `identity`.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    numbered = number_documents(docs, identity)
    slot = F.col("slot")
    position = Permutation(numbered.count(), seed).forward(F.col("row_number"))
    return numbered.withColumn("slot", position).withColumns(
        {"shard": (slot % shards).cast("int"), "slot": integer_divide(slot, shards)}
    )


def write_shards(docs: DataFrame, folder: str, shards: int, seed: int = 0) -> str:
    """Publish Parquet partitioned by shard, with files and rows in slot order, and return the path.

    The number of tasks writing each shard scales with its size.
    """
    with VersionedFolder(docs.sparkSession, folder).publish() as path:
        ordered = assign_shards(docs, shards, seed).orderBy("shard", "slot")
        ordered.write.partitionBy("shard").parquet(path)
    return path
