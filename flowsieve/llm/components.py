"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.steps import Steps
from flowsieve.operators.joins import salted_join


def connected_components(input_edges: DataFrame, steps: Steps) -> DataFrame:
    """Label each non-root `node` with its `component`, the smallest reachable node id.

    `input_edges` has two node id columns, in either order. Each iteration attaches every node to
    its smallest neighbour, moves its other edges to the parents and halves the tree height. This
    takes a polylogarithmic number of iterations (Liu and Tarjan, 2019). Hot join keys are salted.
    """
    edges = steps.store(
        _orient_edges(
            input_edges, *(input_edges[name] for name in input_edges.columns)
        ),
        "links",
    )
    while not _is_star_forest(edges):
        parents = edges.groupBy("node").agg(F.min("to").alias("parent"))
        dst_parents = parents.toDF("to", "above")
        joined = salted_join(edges, dst_parents, "to", ["node"], "left").join(
            parents, "node"
        )
        src = F.expr("IF(to = parent, node, parent)")
        dst = F.coalesce("above", "to")
        edges = steps.store(_orient_edges(joined, src, dst), "links")
    return edges.toDF("node", "component")


def merge_components(
    components: DataFrame, new_edges: DataFrame, steps: Steps
) -> DataFrame:
    """Incrementally update a `connected_components` result with `new_edges`.

    Endpoints must be component ids or unassigned nodes. Only the new edges are iterated over;
    previously assigned nodes are relabelled once, regardless of the number of iterations.
    """
    merged = connected_components(new_edges, steps)
    component_map = merged.toDF("component", "above")
    remapped = salted_join(components, component_map, "component", ["node"], "left")
    return merged.union(remapped.select("node", F.coalesce("above", "component")))


def _orient_edges(edges: DataFrame, a: Column, b: Column) -> DataFrame:
    """Orient edges from larger id (`node`) to smaller (`to`), dropping duplicates and self-loops."""
    return (
        edges.filter(a != b)
        .select(F.greatest(a, b), F.least(a, b))
        .toDF("node", "to")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "to")).alias("end", "id"))
    flagged = endpoints.groupBy("id").agg(
        F.expr("min(end) = 0 AND count(*) > 1").alias("tangled")
    )
    return flagged.filter("tangled").count() == 0
