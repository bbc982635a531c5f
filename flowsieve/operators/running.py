"""Running totals and ranks over groups of any size.

A window partitioned only by the group key would sort the whole group in one task. Instead, rows are
range-partitioned into blocks of similar size. Each block computes its running sums locally, which
are then offset by the totals of the preceding blocks.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import column, quoted
from flowsieve.operators.joins import broadcast_if_small
from flowsieve.session import register_pickle_by_value
from flowsieve.sources.scratch import checkpoint

register_pickle_by_value(__name__)

_BLOCK, _PART = "_block", "_block_and_group"


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    amounts: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total `running_<amount>` and group total `all_<amount>` per amount.

    Amounts must be non-null integers. `order_by` must be unique within each group; aggregate tied
    rows first.
    """
    group_cols = [column(name) for name in group_by]
    # Range boundaries are sampled, so checkpoint to give every read below the same partitioning.
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    blocks = checkpoint(sorted_df.withColumn(_BLOCK, F.spark_partition_id()))
    if blocks.rdd.getNumPartitions() <= 1:
        return _add_window_sums(blocks.coalesce(1), group_cols, order_by, amounts).drop(
            _BLOCK
        )

    keys = [_BLOCK, *group_cols]
    subtotals = blocks.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    # Local running sums do not reset between groups, so subtract the block's preceding groups.
    block_window = Window.partitionBy(_BLOCK).orderBy(*keys)
    offsets = _add_window_sums(subtotals, group_cols, [F.asc(_BLOCK)], amounts).select(
        *keys,
        *(
            (F.col(f"running_{n}") - F.sum(n).over(block_window)).alias(f"shift_{n}")
            for n in amounts
        ),
        *(f"all_{name}" for name in amounts),
    )
    offsets = broadcast_if_small(checkpoint(offsets)).withColumn(_PART, F.struct(*keys))
    template_df = blocks.withColumns(
        {f"running_{name}": F.lit(0).cast("long") for name in amounts}
    )
    return (
        blocks.mapInArrow(
            partial(_add_partition_running_sums, amounts), template_df.schema
        )
        .withColumn(_PART, F.struct(*keys))
        .join(offsets.drop(_BLOCK, *group_by), _PART)
        .selectExpr(
            *map(quoted, df.columns),
            *(f"shift_{name} + running_{name} AS running_{name}" for name in amounts),
            *(f"all_{name}" for name in amounts),
        )
    )


def number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    numbered = add_running_totals(
        df.withColumn("one", F.lit(1)), group_by, order_by, ["one"]
    )
    return numbered.withColumnRenamed("running_one", output_col).drop("one", "all_one")


def _add_window_sums(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[Column],
    amounts: Sequence[str],
) -> DataFrame:
    """Add running and total sums with window functions; each partition must fit in one task."""
    total_window = Window.partitionBy(*partition_by)
    running_window = total_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windows = {"running": running_window, "all": total_window}
    return df.withColumns(
        {
            f"{prefix}_{name}": F.sum(name).over(w)
            for prefix, w in windows.items()
            for name in amounts
        }
    )


def _add_partition_running_sums(
    amounts: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add running sums of the integer `amounts` columns across all batches of a partition."""
    totals = dict.fromkeys(amounts, 0)
    for batch in batches:
        for name in amounts:
            sums = totals[name] + np.cumsum(batch[name].to_numpy(), dtype=np.int64)
            batch, totals[name] = (
                batch.append_column(f"running_{name}", pa.array(sums)),
                sums[-1],
            )
        yield batch
