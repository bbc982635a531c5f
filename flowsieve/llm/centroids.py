"""Subtree sums by centroid decomposition, for arbitrarily deep or unbalanced forests.

Nodes whose subtree weight (`mass`) exceeds half their component's form a path from its root to its
centroid. The amounts in the centroid's subtree are summed and added to every node on that path.
Removing the centroid leaves components of at most half the weight, which are processed recursively.
Each amount is therefore added to each ancestor exactly once, via the first centroid between them,
and the number of levels is logarithmic in the total weight, regardless of tree depth.

Components too large for one task are split with Spark. The rest are decomposed locally in tasks.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import alias_columns
from flowsieve.llm.steps import Steps
from flowsieve.operators.joins import balanced_join, salted_join
from flowsieve.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MIN_SPLIT_SIZE = 256


def subtree_totals(
    nodes: DataFrame,
    paths: DataFrame,
    amounts: Sequence[str],
    task_nodes: int,
    steps: Steps,
) -> DataFrame:
    """Add a `total_<amount>` column of subtree sums for each integer column in `amounts`.

    `nodes` has `node`, `parent`, `top` (the tree's root), `mass` (subtree weight under any positive
    weights) and `path` (the id of a path to the node). `paths` lists the edges of those paths as
    `path`, `parent` and `node`. Components processed within a task are capped at `task_nodes`
    nodes, and at the larger of the average node count per task and `_MIN_SPLIT_SIZE`.
    """
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    task_nodes = min(task_nodes, max(nodes.count() // n_partitions, _MIN_SPLIT_SIZE))
    nodes = nodes.withColumns(
        {f"total_{name}": F.lit(0).cast("long") for name in amounts}
    )
    local_nodes = nodes.limit(0)
    while True:
        sizes = nodes.groupBy("top").agg(
            *alias_columns(size=F.count("*"), whole=F.max("mass"))
        )
        oversized = steps.store(
            sizes.filter(F.col("size") > task_nodes).drop("size"), "large"
        )
        if oversized.isEmpty():
            break
        flagged = balanced_join(nodes, oversized, "top", ["node"], "left")
        local_nodes = local_nodes.unionByName(
            flagged.filter("whole IS NULL").drop("whole")
        )
        split_nodes = _split_at_centroids(
            flagged.filter("whole IS NOT NULL"), paths, amounts, steps
        )
        nodes = steps.store(split_nodes.select(nodes.columns), "components")
    partitioned = (
        local_nodes.unionByName(nodes).repartition("top").sortWithinPartitions("top")
    )
    return partitioned.mapInArrow(
        partial(_compute_local_totals, amounts), partitioned.schema
    ).drop("top", "mass")


def decompose(
    parents: np.ndarray, mass: np.ndarray, amounts: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return subtree sums and the level count for an in-memory forest. Roots have parent -1."""
    totals = np.zeros_like(amounts)
    remaining = np.arange(len(parents))
    n_levels = 0
    while len(remaining):
        roots = _find_roots(parents)
        on_path = 2 * mass > mass[roots]
        is_centroid = on_path.copy()
        is_centroid[parents[on_path & (parents >= 0)]] = False
        centroid_by_root = np.empty_like(roots)
        centroid_by_root[roots[is_centroid]] = np.flatnonzero(is_centroid)
        centroids = centroid_by_root[roots]

        sums = np.zeros_like(amounts)
        np.add.at(sums, _find_roots(np.where(is_centroid, -1, parents)), amounts)
        totals[remaining[on_path]] += sums[centroids[on_path]]

        keep_mask = ~is_centroid
        new_indices = np.append(np.where(keep_mask, np.cumsum(keep_mask) - 1, -1), -1)
        parents = new_indices[parents[keep_mask]]
        mass = (mass - on_path * mass[centroids])[keep_mask]
        amounts = amounts[keep_mask]
        remaining = remaining[keep_mask]
        n_levels = n_levels + 1
    return totals, n_levels


def _split_at_centroids(
    nodes: DataFrame, paths: DataFrame, amounts: Sequence[str], steps: Steps
) -> DataFrame:
    """Split each component, of total weight `whole`, at its centroid, which becomes a singleton."""
    on_path = 2 * F.col("mass") > F.col("whole")
    centroids = steps.store(
        nodes.filter(on_path)
        .groupBy("top")
        .agg(*alias_columns(centroid=F.min_by("node", "mass"), cut_mass=F.min("mass"))),
        "centroids",
    )
    # The centroid's child on a path becomes the new root for that path's nodes below the centroid.
    join_key = F.struct("path", "top").alias("route")
    centroid_keys = centroids.select("top", F.col("centroid").alias("parent"))
    branches = balanced_join(
        paths.select("path", "parent", "node"), centroid_keys, "parent", ["path"]
    )
    joined = salted_join(
        balanced_join(nodes, centroids, "top", ["node"]).select("*", join_key),
        branches.select(join_key, F.col("node").alias("branch")),
        "route",
        ["node"],
        "left",
    )
    joined = steps.store(joined.drop("route"), "placed")

    is_centroid = F.col("node") == F.col("centroid")
    is_descendant = ~on_path & F.col("branch").isNotNull()
    sums = joined.filter(is_centroid | is_descendant).groupBy("top")
    sums = steps.store(
        sums.agg(*(F.sum(name).alias(f"cut_{name}") for name in amounts)), "sums"
    )

    def compute_delta(name: str) -> Column:
        # A centroid's own amount is added later, when it is processed as a singleton component.
        subtree_sum = F.col(f"cut_{name}")
        return (
            F.when(is_centroid, subtree_sum - F.col(name))
            .when(on_path, subtree_sum)
            .otherwise(0)
        )

    new_root = F.when(is_centroid, F.col("node")).when(is_descendant, F.col("branch"))
    updates = {
        f"total_{name}": F.col(f"total_{name}") + compute_delta(name)
        for name in amounts
    } | {
        "top": F.coalesce(new_root, "top"),
        "mass": F.col("mass")
        - F.when(on_path & ~is_centroid, F.col("cut_mass")).otherwise(0),
    }
    return balanced_join(joined, sums, "top", ["node"]).withColumns(updates)


def _compute_local_totals(
    amounts: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for forest in _rebatch_by_component(batches):
        parent_indices = pc.index_in(forest["parent"], forest["node"])
        parents = pc.if_else(
            pc.equal(forest["node"], forest["top"]), -1, parent_indices
        ).to_numpy()
        node_amounts = np.column_stack(
            [forest[name].to_numpy() for name in amounts]
        ).astype(np.int64)
        totals, _ = decompose(parents, forest["mass"].to_numpy(), node_amounts)
        columns = dict(zip(forest.column_names, forest.columns))
        for name, delta in zip(amounts, totals.T):
            columns[f"total_{name}"] = forest[f"total_{name}"].to_numpy() + delta
        yield pa.record_batch(columns)


def _rebatch_by_component(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `top` so that no component spans multiple batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        split_index = pc.index(batch["top"], batch["top"][-1]).as_py()
        if buffer and buffer[-1]["top"][-1] != batch["top"][-1]:
            yield pa.concat_batches([*buffer, batch.slice(0, split_index)])
            buffer, batch = [], batch.slice(split_index)
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _find_roots(parents: np.ndarray) -> np.ndarray:
    """Find the root of each node's tree by pointer doubling."""
    roots = np.where(parents < 0, np.arange(len(parents)), parents)
    while not np.array_equal(ancestors := roots[roots], roots):
        roots = ancestors
    return roots
