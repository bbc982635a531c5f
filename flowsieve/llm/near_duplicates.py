"""Near-duplicate detection with MinHash LSH and sequential Bayesian verification.

Documents with identical shingle sets are first collapsed into one node. Nodes are candidates if
they share a bucket, i.e. one band of their signatures. Candidate pairs are never materialized as
rows. Instead, nodes are compared in size-bounded blocks: the sequential test runs on signatures
alone, and texts are joined in for exact verification only for nodes with a pair that passes.

1. Sort nodes by leader (the smallest node in any of their buckets) and split them into blocks, each
   of which also includes its leaders. This resolves small groups and connects most of a large one.
2. A bucket is unresolved if it still spans multiple components and multiple blocks. If it is also
   oversized, e.g. because of a shared template, `prefix_filter` replaces it with buckets keyed by
   the rare shingles through which its nodes could still meet the threshold.
3. Split the nodes of unresolved buckets into blocks again, and compare two blocks only if they have
   different components in such a bucket. Buckets are never truncated, so no candidate is lost.

Rows are keyed by both id and text, so rows with null or duplicate ids are matched like any other,
and ids may be of any sortable type. Null and empty texts match nothing. Long texts are not
truncated. Empty input produces an empty result.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.functions.columns import alias_columns, as_struct
from flowsieve.llm.components import connected_components, merge_components
from flowsieve.llm.memory import lean_heap, limit_arrow_batch_size
from flowsieve.llm.minhash import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    link_nodes,
    sketch,
    filter_candidate_nodes,
)
from flowsieve.llm.prefix_filter import rare_shingle_buckets
from flowsieve.llm.steps import Steps, materialize_as_parquet
from flowsieve.operators.joins import fits_broadcast, salted_join, wide_key_join
from flowsieve.operators.running import add_running_totals

BLOCK_BYTES = 4 << 20

# Per-node overhead added to the text size, which bounds the number of pairs in a block.
_NODE_BYTES = 2048
# Unresolved buckets with more nodes than this justify the cost of the prefix filter.
_CROWD = 32
_BLOCKS_PER_ROW = 256
_BLOCK_PAIR_KEYS = ["low_block", "high_block"]


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row, ignoring other columns.

    `component_id` is the smallest id in the connected component (nulls last) and identifies the
    document to keep. Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than
    one shingle is treated as a single shingle. Each task holds about twice `block_bytes` of text
    at a time.
    """
    with Steps() as steps:
        groups = _assign_groups(docs, similarity, block_bytes, steps)
        return materialize_as_parquet(groups.drop("identity"), "groups")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep one row per near-duplicate group, with all columns. Exact duplicates are dropped too."""
    with Steps() as steps:
        duplicate_keys = materialize_as_parquet(
            _assign_groups(docs, similarity, block_bytes, steps)
            .groupBy("identity", "kept")
            .count()
            .filter("NOT kept OR count > 1")
            .selectExpr("identity", "kept AS keep_one"),
            "surplus",
        )
    rows = docs.select(*alias_columns(identity=_row_key(), row=as_struct(docs.columns)))
    flagged = _join_on_row_key(rows, duplicate_keys, "left")
    deduplicated = flagged.filter("keep_one IS NULL").select("row")
    if not duplicate_keys.filter("keep_one").isEmpty():
        first_rows = (
            flagged.filter("keep_one")
            .groupBy("identity")
            .agg(F.min_by("row", "serial"))
        )
        deduplicated = deduplicated.union(first_rows.drop("identity"))
    return deduplicated.select("row.*")


def _row_key() -> Column:
    return F.concat_ws(":", F.xxhash64("text"), F.col("doc_id").cast("string"))


def _join_on_row_key(rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
    """Add a `serial` id and join on `identity`, broadcasting a small `table` to avoid a shuffle."""
    rows = rows.withColumn("serial", F.monotonically_increasing_id())
    if fits_broadcast(table):
        return wide_key_join(rows, F.broadcast(table), "identity", how)
    return salted_join(rows, table, "identity", ["serial"], how)


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int, steps: Steps
) -> DataFrame:
    """Return each row's group and `identity`. The result is readable only while `steps` is open."""
    texts = docs.select("doc_id", _row_key().alias("identity"), "text")
    sketch_schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(SKETCH_SCHEMA)]
    )
    rank = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "identity"
    ).alias("rank")
    sketches = texts.mapInArrow(partial(sketch, similarity=similarity), sketch_schema)
    sketches = sketches.withColumn("node", F.monotonically_increasing_id())
    with limit_arrow_batch_size(docs.sparkSession):
        sketches = steps.store(sketches, "sketches")
    nodes = steps.store(
        sketches.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(
            F.min(F.struct(rank, "node", "n_bytes", "bands", "signature")).alias(
                "first"
            )
        )
        .select("content", "first.*"),
        "nodes",
    )
    components = _find_components(
        nodes, texts.drop("doc_id"), similarity, block_bytes, steps
    )
    content_groups = steps.store(
        _with_component(nodes.select("node", "content", "rank"), components), "classes"
    )
    representatives = content_groups.groupBy("component").agg(
        F.min("rank").alias("first")
    )
    content_groups = salted_join(
        content_groups, representatives, "component", ["node"]
    ).select("content", "first")
    rows = sketches.select(rank, "node", "n_shingles", "content")
    representative = F.coalesce("first", "rank")
    return salted_join(rows, content_groups, "content", ["node"], "left").select(
        "rank.doc_id",
        "n_shingles",
        *alias_columns(
            component_id=representative["doc_id"], kept=representative == F.col("rank")
        ),
        "rank.identity",
    )


def _find_components(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
    steps: Steps,
) -> DataFrame:
    """Return the `component` of each `node` that is connected to a node with a smaller id."""
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    members = steps.store(
        salted_join(node_buckets, shared_buckets, "bucket", ["node"]), "buckets"
    )
    candidates = _with_texts(members, nodes, texts, steps)

    singletons = candidates.selectExpr(
        "node", "n_bytes", "leader", "node AS component", "true AS early"
    )
    blocks = steps.store(
        _assign_blocks(singletons, block_bytes).drop("component"), "blocks"
    )
    edges = _find_similar_pairs(
        _within_block_assignments(blocks), candidates, similarity, steps
    )
    components = connected_components(edges, steps)

    labelled_nodes = _with_component(
        blocks.select("node", "n_bytes", "block"), components
    )
    members = members.selectExpr("node", "bucket", "0L AS size", "0L AS reach")
    unresolved = steps.store(
        _unresolved_bucket_members(members, labelled_nodes), "open-buckets"
    )
    if not (oversized_buckets := unresolved.filter("crowded")).isEmpty():
        nodes_to_rebucket = candidates.join(
            oversized_buckets.select("node").distinct(), "node", "left_semi"
        )
        rebucketed = _unresolved_bucket_members(
            rare_shingle_buckets(nodes_to_rebucket, similarity, steps), labelled_nodes
        )
        unresolved = steps.store(rebucketed, "narrowed").unionByName(
            unresolved.filter("NOT crowded")
        )
    if unresolved.isEmpty():
        return components
    unresolved_nodes = unresolved.groupBy("node", "component", "n_bytes").agg(
        *alias_columns(leader=F.min("leader"), early=F.bool_or("early"))
    )
    blocks = steps.store(_assign_blocks(unresolved_nodes, block_bytes), "blocks")
    edges = _find_similar_pairs(
        _cross_block_assignments(unresolved, blocks, steps),
        candidates,
        similarity,
        steps,
    )
    return merge_components(components, edges, steps)


def _with_texts(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, steps: Steps
) -> DataFrame:
    """Return each node that shares a bucket, with its smallest `leader`, its sketch and its text."""
    node_leaders = members.groupBy("node").agg(F.min("leader").alias("leader"))
    candidate_keys = steps.store(
        node_leaders.join(nodes.select("node", "rank.identity"), "node"), "wanted"
    )
    return steps.store(
        _join_on_row_key(texts, candidate_keys, "inner")
        .select("node", "leader", "text")
        .dropDuplicates(["node"])
        .join(nodes.select("node", "n_bytes", "bands", "signature"), "node"),
        "candidates",
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _find_similar_pairs(
    assignments: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    steps: Steps,
) -> DataFrame:
    """Prune each block pair by signature, then verify the remaining nodes on their full texts."""

    def prune(block_pair: pa.Table) -> pa.Table:
        return filter_candidate_nodes(block_pair, similarity)

    def verify(block_pair: pa.Table) -> pa.Table:
        with lean_heap():
            return link_nodes(block_pair, similarity)

    with_signatures = assignments.join(
        candidates.select("node", "bands", "signature"), "node"
    )
    filtered = with_signatures.groupBy(*_BLOCK_PAIR_KEYS).applyInArrow(
        prune, with_signatures.schema
    )
    with_texts = steps.store(filtered, "survivors").join(
        candidates.select("node", "text"), "node"
    )
    return with_texts.groupBy(*_BLOCK_PAIR_KEYS).applyInArrow(verify, "a long, b long")


def _assign_blocks(nodes: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each node a `block`, ordered by `leader`, `early` and `component`. Nodes must be distinct."""
    weighted = nodes.withColumn("weight", F.col("n_bytes") + _NODE_BYTES)
    order = [F.asc(name) for name in ("leader", "early", "component", "node")]
    block_expr = f"(running_weight - weight) DIV {block_bytes} AS block"
    with_totals = add_running_totals(weighted, [], order, ["weight"])
    return with_totals.selectExpr("node", "component", "n_bytes", "leader", block_expr)


def _within_block_assignments(blocks: DataFrame) -> DataFrame:
    """Pair each block with itself, adding its nodes' leaders to connect groups that span blocks."""
    assignments = blocks.select(
        "block", F.explode(F.array("node", "leader")).alias("node")
    )
    derived_columns = dict.fromkeys(_BLOCK_PAIR_KEYS, F.col("block")) | {
        "component": F.col("node")
    }
    return assignments.distinct().withColumns(derived_columns)


def _unresolved_bucket_members(
    members: DataFrame, labelled_nodes: DataFrame
) -> DataFrame:
    """Return labelled members of buckets that may still yield an edge, within `size`/`reach` bounds."""
    is_unresolved = (F.min("component") < F.max("component")) & (
        F.min("block") < F.max("block")
    )
    bucket_stats = alias_columns(
        crowded=F.count("*") > _CROWD, smallest=F.min("size"), farthest=F.max("reach")
    )
    buckets = (
        members.join(labelled_nodes, "node")
        .groupBy("bucket")
        .agg(
            *alias_columns(leader=F.min("component"), is_open=is_unresolved),
            *bucket_stats,
        )
        .filter("is_open AND farthest >= smallest")
    )
    return (
        salted_join(members, buckets, "bucket", ["node"])
        .filter("reach >= smallest AND farthest >= size")
        .selectExpr("node", "bucket", "leader", "crowded", "reach >= size AS early")
        .join(labelled_nodes.drop("block"), "node")
    )


def _cross_block_assignments(
    members: DataFrame, blocks: DataFrame, steps: Steps
) -> DataFrame:
    """Assign each node to the block pairs in which it shares a bucket with a different component.

    At least one side must be `early` in that bucket, which always holds for LSH band buckets.
    Within a bucket, blocks containing the same single component form a group (`camp`), as do blocks
    containing several components. Groups are joined before blocks, so no block pairs are generated
    within an already resolved group.
    """
    single_component = F.when(
        F.min("component") == F.max("component"), F.min("component")
    )
    bucket_blocks = steps.store(
        members.join(blocks, ["node", "component"])
        .groupBy("bucket", "block", "early")
        .agg(single_component.alias("only"), F.collect_list("node").alias("nodes"))
        .select(F.struct("bucket", "only", "early").alias("camp"), "block", "nodes"),
        "bucket-parts",
    )
    block_range = F.expr(f"block DIV {_BLOCKS_PER_ROW}").alias("stretch")
    blocks_by_group = bucket_blocks.groupBy(
        "camp.bucket", "camp.only", "camp.early", block_range
    ).agg(F.collect_list("block").alias("others"))
    candidate_blocks = (
        bucket_blocks.select("camp", "camp.bucket")
        .distinct()
        .join(blocks_by_group, "bucket")
        .filter("coalesce(camp.only != only, true) AND (camp.early OR early)")
    )
    return (
        salted_join(bucket_blocks, candidate_blocks, "camp", ["block"])
        .repartition("block", "stretch")
        .withColumn("other", F.explode("others"))
        .groupBy("block", "stretch", "other")
        .agg(F.flatten(F.collect_list("nodes")).alias("nodes"))
        .select(
            "block",
            F.least("block", "other").alias("low_block"),
            F.greatest("block", "other").alias("high_block"),
            F.explode(F.array_distinct("nodes")).alias("node"),
        )
        .join(blocks.select("node", "component"), "node")
    )
