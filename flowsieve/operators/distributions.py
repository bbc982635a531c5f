"""Exact rank-based statistics for numeric columns."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import explode_rows, column, format_columns_sql
from flowsieve.operators.profile import CLASS_NAMES
from flowsieve.operators.reshape import apply_to_train_and_test, numeric_cells
from flowsieve.operators.running import add_running_totals
from flowsieve.session import register_pickle_by_value
from flowsieve.sources.scratch import checkpoint
from flowsieve.sources.tables import create_small_df

register_pickle_by_value(__name__)

# A value is common if it occurs in at least 1 / COMMON_VALUES of the rows, so this is also the
# maximum number of common values per column.
COMMON_VALUES = 4096

_SOURCES = ("train", "test")


def compute_numeric_drift(
    train: DataFrame, test: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov `distance` of each column, overall and per class.

    The distance is the maximum gap between the train and test empirical CDFs, and `at_value` is
    the smallest value at which it occurs. Missing values are ignored; both results are null if
    either table has no non-missing values.
    """
    subsets = {"all": F.lit(True)} | {
        name: F.col("label") == n for n, name in CLASS_NAMES.items()
    }
    count_exprs = {
        f"{src}_{subset}": F.count_if((F.col("src") == src) & in_subset)
        for src in _SOURCES
        for subset, in_subset in subsets.items()
    }
    value_counts = (
        apply_to_train_and_test(
            train, test, numeric_cells, columns, column(target).alias("label")
        )
        .filter(F.col("value").isNotNull())
        .groupBy("position", "value")
        .agg(*(count.alias(name) for name, count in count_exprs.items()))
    )

    def build_ks_row(subset: str) -> dict[str, str | Column]:
        n_train, n_test = (F.max(f"all_{src}_{subset}") for src in _SOURCES)
        # Use a common denominator for both CDFs so that gaps compare exactly.
        gap = F.expr(
            f"abs(CAST(running_train_{subset} AS decimal(18)) * all_test_{subset}"
            f" - CAST(running_test_{subset} AS decimal(18)) * all_train_{subset}) AS gap"
        )
        is_observed = F.expr(f"train_{subset} + test_{subset} > 0")
        max_gap = F.max(F.when(is_observed, F.struct(gap, -F.col("value"), "value")))
        is_comparable = F.least(n_train, n_test) > 0
        return {
            "subset": subset,
            "train_values": n_train,
            "test_values": n_test,
            "distance": F.when(
                is_comparable, max_gap["gap"] / (n_train.cast("double") * n_test)
            ),
            "at_value": F.when(is_comparable, max_gap["value"]),
        }

    ks_stats = (
        add_running_totals(
            value_counts, ["position"], [F.asc("value")], list(count_exprs)
        )
        .groupBy("position")
        .agg(explode_rows(map(build_ks_row, subsets)))
    )
    output_keys = [
        (n, name, subset) for n, name in enumerate(columns) for subset in subsets
    ]
    return (
        create_small_df(
            train.sparkSession,
            output_keys,
            "position int, column_name string, subset string",
        )
        .join(ks_stats, ["position", "subset"], "left")
        .select(
            "column_name",
            "subset",
            "train_values",
            "test_values",
            "distance",
            "at_value",
        )
        .fillna(0, ["train_values", "test_values"])
    )


def compute_rank_correlations(
    df: DataFrame, columns: Sequence[str], row_id: str
) -> DataFrame:
    """Spearman's `correlation` of each pair of columns, which must have no missing values.

    Tied values share the mean of their ranks, and a constant column correlates as null. Common
    values get their ranks within the task that reads them. Only the others are joined to theirs,
    so that join has no hot key.
    """
    cells = numeric_cells(df, columns, column(row_id).alias("row"))
    value_counts = cells.groupBy("position", "value").agg(F.count("*").alias("n"))
    ranks = checkpoint(
        add_running_totals(
            value_counts, ["position"], [F.asc("value")], ["n"]
        ).selectExpr(
            "position",
            "value",
            "running_n - (n + all_n) / 2 AS centred",
            f"n * {COMMON_VALUES} >= all_n AS common",
        )
    )
    common_ranks = ranks.filter("common")
    join_keys = ["position", "value"]
    rare_ranks = (
        cells.join(F.broadcast(common_ranks), join_keys, "left_anti")
        .join(ranks.filter("NOT common"), join_keys)
        .groupBy("row")
        .agg(F.collect_list(F.struct("position", "centred")).alias("rare"))
    )
    values = F.expr(
        f"array({format_columns_sql('CAST({c} AS double)', columns)}) AS values"
    )
    sum_products = partial(
        _sum_rank_products, common_ranks.toArrow().sort_by("value"), len(columns)
    )
    sums = (
        df.select(column(row_id).alias("row"), values)
        .join(rare_ranks, "row", "left")
        .mapInArrow(sum_products, "slot long, amount double")
        .groupBy("slot")
        .agg(F.sum("amount"))
    )
    products = np.zeros((len(columns), len(columns)))
    for flat_index, product_sum in sums.collect():
        products.flat[flat_index] = product_sum

    def compute_correlation(a: int, b: int) -> float | None:
        denominator = np.sqrt(products[a, a] * products[b, b])
        return (
            float(np.clip(products[a, b] / denominator, -1, 1)) if denominator else None
        )

    pairs = combinations(range(len(columns)), 2)
    return create_small_df(
        df.sparkSession,
        [(columns[a], columns[b], compute_correlation(a, b)) for a, b in pairs],
        "column_name string, other_column string, correlation double",
    )


def _sum_rank_products(
    common: pa.Table, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the products of centred ranks for each pair of columns within one partition."""
    positions, values, centred = (
        common[n].to_numpy() for n in ("position", "value", "centred")
    )
    sums = np.zeros((width, width))
    for batch in batches:
        ranks = batch["values"].flatten().to_numpy().reshape(-1, width).copy()
        for position in np.unique(positions):
            column_mask = positions == position
            indices = np.searchsorted(values[column_mask], ranks[:, position])
            ranks[:, position] = centred[column_mask].take(indices, mode="clip")
        rare_positions, rare_ranks = batch["rare"].flatten().flatten()
        row_indices = batch["rare"].value_parent_indices().to_numpy()
        ranks[row_indices, rare_positions.to_numpy()] = rare_ranks.to_numpy()
        sums += ranks.T @ ranks
    yield pa.record_batch({"slot": np.arange(width**2), "amount": sums.ravel()})
