"""Exact search for the best threshold rules over every value of every numeric column.

Sorting all distinct values would shuffle most of the table. Instead, class counts are aggregated
into a coarse histogram whose bucket boundaries are valid candidate thresholds. The cost functions
are concave in the class counts on one side of the threshold, so the cost within a bucket is bounded
below by its corners: all or none of its attacks combined with all or none of its normal rows. Only
buckets whose lower bound could match the best boundary are rescanned for their distinct values.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import explode_rows, column, alias_columns
from flowsieve.functions.values import threshold_rule
from flowsieve.operators.order_statistics import magnitude_bucket
from flowsieve.operators.reshape import numeric_cells
from flowsieve.operators.running import add_running_totals
from flowsieve.operators.splitting import count_rows_by_class
from flowsieve.sources.scratch import checkpoint
from flowsieve.sources.tables import create_small_df

# Pruning compares costs as doubles; this tolerance prevents rounding errors from discarding ties.
_MARGIN = 1 + 1e-9

# The histogram grows with the number of nodes per level, so tree depth is limited.
MAX_DEPTH = 5

# SQL cost templates; {n0} and {n1} are the row counts of each class at or above the threshold.
_ERROR_TEMPLATES = {
    "ge": "{n0} + node_1 - {n1}",
    "lt": "(present_0 - {n0}) + node_1 - (present_1 - {n1})",
}
_IMPURITY_TEMPLATE = (
    "double({n0}) * {n1} / greatest({n0} + {n1}, 1)"
    " + double(node_0 - {n0}) * (node_1 - {n1}) / greatest(node_0 + node_1 - {n0} - {n1}, 1)"
)


def find_best_rules(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Return the most accurate threshold rule for each column.

    A rule predicts attack either at or above (`ge`) or below (`lt`) its threshold. Missing values
    predict normal. Ties are broken in favor of `ge`, then the smaller threshold.
    """
    min_error_template = f"least({', '.join(_ERROR_TEMPLATES.values())})"
    candidates = _find_candidate_thresholds(
        df, columns, target, F.lit(1), "position", min_error_template
    )
    correct = F.col("n_rows") - F.col("best.wrong")
    return (
        candidates.select(
            "position",
            "threshold",
            F.expr("node_0 + node_1 AS n_rows"),
            explode_rows(
                {"direction": name, "wrong": _build_cost_expr(sql)}
                for name, sql in _ERROR_TEMPLATES.items()
            ),
        )
        .groupBy("position", "n_rows")
        .agg(F.min(F.struct("wrong", "direction", "threshold")).alias("best"))
        .select(
            F.lit(list(columns))[F.col("position")].alias("column_name"),
            "best.direction",
            "best.threshold",
            correct.alias("correct"),
            (correct / F.col("n_rows")).alias("accuracy"),
        )
    )


@dataclass
class _Node:
    node: int
    n_rows: int
    attacks: int
    column_name: str | None = None
    threshold: float | None = None


def fit_rule_tree(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    depth: int = 3,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Fit a decision tree of `column >= threshold` rules, minimizing Gini impurity at each split.

    Node k routes rows that match its rule to 2k + 1 and all others to 2k. Ties are broken in favor
    of the earlier column, then the smaller threshold. All nodes of a level share the same passes,
    so each level doubles the collected histogram; raise `max_depth` if driver memory allows.
    """
    if depth > max_depth:
        raise ValueError(f"depth must be at most {max_depth}")
    class_counts = count_rows_by_class(df, target)
    nodes = {1: _Node(1, sum(class_counts.values()), class_counts.get(1, 0))}
    node_filters = {1: F.lit(True)}
    for _ in range(depth):
        impure_filters = {
            k: cond
            for k, cond in node_filters.items()
            if 0 < nodes[k].attacks < nodes[k].n_rows
        }
        if not impure_filters:
            break
        node_id = F.coalesce(*(F.when(cond, k) for k, cond in impure_filters.items()))
        node_filters = {}
        for split in _find_best_splits(df, columns, target, node_id).collect():
            parent = nodes[split.node]
            left = 2 * split.node
            right = 2 * split.node + 1
            parent.column_name, parent.threshold = (
                columns[split.position],
                split.threshold,
            )
            n_above = split.above_0 + split.above_1
            nodes[left] = _Node(
                left, parent.n_rows - n_above, parent.attacks - split.above_1
            )
            nodes[right] = _Node(right, n_above, split.above_1)
            matches = threshold_rule(column(parent.column_name), split.threshold) == 1
            node_filters[left], node_filters[right] = (
                impure_filters[split.node] & ~matches,
                impure_filters[split.node] & matches,
            )
    return create_small_df(
        df.sparkSession,
        [astuple(nodes[k]) for k in sorted(nodes)],
        "node int, n_rows bigint, attacks bigint, column_name string, threshold double",
    ).withColumn("prediction", F.expr("CAST(2 * attacks > n_rows AS int)"))


def _find_best_splits(
    df: DataFrame, columns: Sequence[str], target: str, node_id: Column
) -> DataFrame:
    """Return the split with the lowest impurity for each splittable node."""
    # Recompute the impurity as a ratio of integers so that ties are detected exactly.
    above = "(above_0 + above_1)"
    below = "(below_0 + below_1)"
    counts_below = [
        f"CAST(node_{y} - above_{y} AS decimal(19)) AS below_{y}" for y in (0, 1)
    ]
    candidates = (
        _find_candidate_thresholds(
            df, columns, target, node_id, "node", _IMPURITY_TEMPLATE
        )
        .selectExpr("*", *counts_below)
        .filter(f"{below} > 0")
        .selectExpr(
            "*",
            f"{below} * above_0 * above_1 + below_0 * below_1 * {above} AS numerator",
            f"{below} * {above} AS denominator",
        )
    )
    sort_keys = [_long_division("numerator", "denominator"), "position", "threshold"]
    return (
        candidates.groupBy("node")
        .agg(F.min(F.struct(*sort_keys, "above_0", "above_1")).alias("best"))
        .select(
            "node", "best.position", "best.threshold", "best.above_0", "best.above_1"
        )
    )


def _long_division(numerator: str, denominator: str) -> Column:
    """Return the quotient's integer part and 60 decimals as an array that sorts numerically."""
    digits = []
    for _ in range(6):
        digits.append(f"{numerator} div {denominator}")
        numerator = f"({numerator} % {denominator} * {10**12})"
    return F.expr(f"array({', '.join(digits)})")


def _build_cost_expr(template: str, n0: str = "above_0", n1: str = "above_1") -> Column:
    return F.expr(template.format(n0=n0, n1=n1))


def _find_candidate_thresholds(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    node_id: Column,
    group_col: str,
    cost_template: str,
) -> DataFrame:
    """Return candidates that include every minimum-cost threshold in each `group_col` group."""
    node_rows = df.withColumns({"_node": node_id, "_label": column(target)}).filter(
        "_node IS NOT NULL"
    )
    cost_bound = (
        F.min(_build_cost_expr(cost_template)).over(Window.partitionBy(group_col))
        * _MARGIN
    )
    grid = checkpoint(_grid(node_rows, columns).withColumn("bar", cost_bound))
    corner_costs = [
        _build_cost_expr(cost_template, n0, n1)
        for n0 in ("past_0", "above_0")
        for n1 in ("past_1", "above_1")
    ]
    candidate_buckets = grid.filter(
        F.expr("threshold < high") & (F.least(*corner_costs) <= F.col("bar"))
    )

    # The grid's size is independent of the row count, so subsets are safe to collect and broadcast.
    buckets = candidate_buckets.toArrow()
    if len(buckets):
        cells = _cells(node_rows, columns, sorted(set(buckets["position"].to_pylist())))
        expanded = _expand_bucket_candidates(
            cells, F.broadcast(df.sparkSession.createDataFrame(buckets))
        )
        grid = grid.union(expanded.select(grid.columns))
    return grid.filter(_build_cost_expr(cost_template) <= F.col("bar"))


def _expand_bucket_candidates(cells: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return one candidate threshold for each distinct value in the given buckets."""
    keys = ["node", "position", "bucket"]
    value_counts = (
        cells.join(buckets, keys)
        .groupBy(*keys, "value")
        .agg(*_build_class_count_aggs("tied"))
    )
    counts_above = {
        f"above_{y}": F.expr(f"past_{y} + running_tied_{y}") for y in (0, 1)
    }
    return (
        add_running_totals(value_counts, keys, [F.desc("value")], ["tied_0", "tied_1"])
        .join(buckets, keys)
        .withColumns({"threshold": F.col("value"), **counts_above})
    )


def _grid(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one candidate per non-empty bucket, using its minimum value as the `threshold`.

    Each candidate has per-class row counts for higher buckets (`past`), values at or above the
    threshold (`above`), non-missing values (`present`) and the whole node (`node`).
    """
    partition_by = "PARTITION BY node, position"
    sum_templates = [
        f"sum(rows_{{y}}) OVER ({partition_by} ORDER BY bucket DESC NULLS LAST) AS above_{{y}}",
        f"sum(IF(bucket IS NULL, 0, rows_{{y}})) OVER ({partition_by}) AS present_{{y}}",
        f"sum(rows_{{y}}) OVER ({partition_by}) AS node_{{y}}",
    ]
    return (
        _cells(df, columns, range(len(columns)))
        .groupBy("node", "position", "bucket")
        .agg(
            *alias_columns(threshold=F.min("value"), high=F.max("value")),
            *_build_class_count_aggs("rows"),
        )
        .selectExpr(
            "*", *(template.format(y=y) for template in sum_templates for y in (0, 1))
        )
        .selectExpr("*", "above_0 - rows_0 AS past_0", "above_1 - rows_1 AS past_1")
        .filter("bucket IS NOT NULL")
    )


def _cells(
    df: DataFrame, columns: Sequence[str], positions: Sequence[int]
) -> DataFrame:
    """Unpivot and bucket the columns at `positions`, without reading the other columns."""
    id_cols = [F.col("_node").alias("node"), F.col("_label").alias("label")]
    cells = numeric_cells(df, [columns[position] for position in positions], *id_cols)
    return cells.withColumns(
        {
            "position": F.expr(f"array({', '.join(map(str, positions))})[position]"),
            "bucket": magnitude_bucket(F.col("value")),
        }
    )


def _build_class_count_aggs(prefix: str) -> list[Column]:
    return [F.count_if(F.col("label") == y).alias(f"{prefix}_{y}") for y in (0, 1)]
