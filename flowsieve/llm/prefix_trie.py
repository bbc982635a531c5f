"""Build a prefix trie of conversation turns and measure the savings from prefix sharing.

Each distinct prefix of turns (role and text) is a node, and the root is the empty prefix. A node's
members are the conversations that start with its prefix. Texts are hashed at read time, and each
node ID is a 127-bit polynomial hash of its turns' digests. The hash can be resumed across blocks,
so no conversation has to be processed by a single task. Subtree totals are computed by
`centroids`.

- Turns are ordered by `turn`, nulls first. Tied and duplicate rows all count as turns, ordered by
  digest. A null role or text is treated as empty, and long texts are not truncated.
- Conversation IDs are integers. Rows with a null ID are dropped.
- Other columns are ignored. With no conversations the result is empty, without even a root node.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import alias_columns
from flowsieve.functions.metrics import total
from flowsieve.llm.centroids import subtree_totals
from flowsieve.llm.steps import Steps, materialize_as_parquet
from flowsieve.operators.joins import salted_join
from flowsieve.session import register_pickle_by_value
from flowsieve.sources.scratch import checkpoint, passing_checkpoints

register_pickle_by_value(__name__)

NODES_PER_TASK = 200_000

_PRIME = 2**127 - 1
_BASE = 0x5851F42D4C957F2D14057B7EF767814F
_ROOT = 1
_VISITS_SCHEMA = "path long, depth long, turns_left long, size long, node binary, parent binary, top binary"
_ID_BITS_PER_PIECE = 12
_ROW_BATCH_SIZE = 10_000


class _Position(NamedTuple):
    """The current state of a conversation's traversal of the trie."""

    n_turns: int = 0
    depth: int = 0
    node: int = _ROOT
    top: int = _ROOT

    def after(self, digest: int) -> "_Position":
        node = (self.node * _BASE + digest) % _PRIME
        return _Position(
            self.n_turns, self.depth + 1, node, self.top if self.depth else node
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    task_nodes: int = NODES_PER_TASK,
) -> DataFrame:
    """Return one row per trie node, given `turns` with `conv_id`, `turn`, `role` and `text`.

    `conversations` may supply extra `conv_id`s; those with no turns end at the root. Output columns:

    - `node`, `parent`: hash IDs of the node and its parent, stable across tables.
    - `conv_id`, `parent_conv_id`, `depth`: its minimum member ID, its parent's, and its depth.
    - `n_convs`, `n_children`, `n_leaves`: counts of its members, children and subtree leaves.
    - `saved_chars`: code points saved across its subtree by storing each shared turn only once.
    - `n_ends`, `ends_sha256`: the number of conversations that end at the node, and the SHA-256 of
      their comma-separated IDs in ascending order.
    """
    if task_nodes < 1:
        raise ValueError("a task must be allowed at least one node")
    with Steps() as steps:
        with passing_checkpoints():
            visits = steps.store(_build_node_visits(turns, conversations), "visits")
        nodes = steps.store(_aggregate_nodes(visits), "nodes")
        nodes_with_totals = subtree_totals(
            nodes, visits, ["leaves", "saved"], task_nodes, steps
        )

        # Subtree totals cover the forest below the root, so sum all its nodes for the root's totals.
        root_leaves, root_saved = (
            nodes.filter("depth > 0").agg(total("leaves"), total("saved")).first()
        )
        child_counts = nodes.groupBy("parent").count().toDF("node", "n_children")
        parents = nodes.filter("leaves = 0").selectExpr(
            "node AS parent", "path AS parent_conv_id"
        )
        edges = salted_join(nodes.select("node", "parent"), parents, "parent", ["node"])
        enriched_nodes = (
            nodes_with_totals.join(edges.drop("parent"), "node", "left")
            .join(child_counts, "node", "left")
            .join(_hash_terminal_ids(visits), "node", "left")
        )
        return materialize_as_parquet(
            enriched_nodes.selectExpr(
                "node",
                "parent",
                "path AS conv_id",
                "depth",
                "parent_conv_id",
                "n_convs",
                "zeroifnull(n_children) AS n_children",
                f"total_leaves + if(depth = 0, {root_leaves}L, 0) AS n_leaves",
                f"total_saved + if(depth = 0, {root_saved}L, 0) AS saved_chars",
                "n_ends",
                "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
            ),
            "trie",
        )


def _build_node_visits(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation (`path`) and visited node, including the root."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    digest = F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)
    path = F.col("conv_id").cast("long").alias("path")
    hashed_turns = turns.select(
        path,
        "turn",
        *alias_columns(digest=F.unhex(F.left(digest, F.lit(32))), size=F.length(text)),
    )
    if conversations is not None:
        hashed_turns = hashed_turns.unionByName(
            conversations.select(path), allowMissingColumns=True
        )
    with Steps() as steps:
        hashed_turns = steps.store(hashed_turns.filter("path IS NOT NULL"), "turns")
        # A header row has a null turn and digest, so it sorts first in its conversation.
        headers = hashed_turns.groupBy("path").agg(F.count("digest").alias("n_turns"))
        rows = hashed_turns.filter("digest IS NOT NULL").unionByName(
            headers, allowMissingColumns=True
        )
        sort_keys = ["path", "turn", "digest"]
        sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        blocks = checkpoint(
            sorted_rows.drop("turn").withColumn("block", F.spark_partition_id())
        )
    return blocks.mapInArrow(partial(_walk, _block_starts(blocks)), _VISITS_SCHEMA)


def _block_starts(blocks: DataFrame) -> dict[int, _Position]:
    """Compute each block's starting position from per-block summaries of the last conversation."""
    schema = "block long, n_turns long, n_read long, first binary, hash binary"
    starts, position = {}, _Position()
    for summary in sorted(
        blocks.mapInArrow(_last_conversation_turns, schema).collect()
    ):
        starts[summary.block] = position
        if summary.n_turns is not None:
            position = _Position(summary.n_turns)
        if summary.n_read:
            node = position.node * pow(_BASE, summary.n_read, _PRIME) + int.from_bytes(
                summary.hash
            )
            position = position.after(int.from_bytes(summary.first))._replace(
                depth=position.depth + summary.n_read, node=node % _PRIME
            )
    return starts


def _last_conversation_turns(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Summarize a block's last conversation; `n_turns` is null if it began in an earlier block."""
    block = None
    n_turns = None
    n_read = 0
    first_digest = b""
    rolling_hash = 0
    for batch in filter(len, batches):
        block = batch["block"][0].as_py()
        header_indices = batch["n_turns"].is_valid().to_numpy(False).nonzero()[0]
        if len(header_indices):
            n_turns = batch["n_turns"][header_indices[-1]].as_py()
            n_read = 0
            first_digest = b""
            rolling_hash = 0
            batch = batch.slice(header_indices[-1] + 1)
        for digest in batch["digest"].to_pylist():
            n_read = n_read + 1
            first_digest = first_digest or digest
            rolling_hash = (rolling_hash * _BASE + int.from_bytes(digest)) % _PRIME
    if block is not None:
        columns = (
            [block],
            pa.array([n_turns], pa.int64()),
            [n_read],
            [first_digest],
            [_encode_node_id(rolling_hash)],
        )
        yield pa.record_batch(
            list(columns), ["block", "n_turns", "n_read", "first", "hash"]
        )


def _walk(
    starts: dict[int, _Position], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    position = None
    for batch in filter(len, batches):
        positions = [position or starts[batch["block"][0].as_py()]]
        for n_turns, digest in zip(
            batch["n_turns"].to_pylist(), batch["digest"].to_pylist()
        ):
            position = (
                positions[-1].after(int.from_bytes(digest))
                if digest
                else _Position(n_turns)
            )
            positions.append(position)
        node_ids = [_encode_node_id(pos.node) for pos in positions]
        del positions[0]
        parent_ids = [
            node_id if pos.depth else None for node_id, pos in zip(node_ids, positions)
        ]
        yield pa.record_batch(
            {
                "path": batch["path"],
                "depth": [pos.depth for pos in positions],
                "turns_left": [pos.n_turns - pos.depth for pos in positions],
                "size": batch["size"].cast(pa.int64()).fill_null(0),
                "node": node_ids[1:],
                "parent": pa.array(parent_ids, pa.binary()),
                "top": [_encode_node_id(pos.top) for pos in positions],
            }
        )


def _encode_node_id(node: int) -> bytes:
    return node.to_bytes(16)


def _aggregate_nodes(visits: DataFrame) -> DataFrame:
    """Aggregate visits into per-node metrics, weighting each node by its conversation count."""
    n_convs = F.count("*")
    n_ends = F.count_if(F.col("turns_left") == 0)
    return visits.groupBy("node", "parent", "top", "depth").agg(
        *alias_columns(
            path=F.min("path"),
            n_convs=n_convs,
            n_ends=n_ends,
            mass=n_convs + F.sum("turns_left"),
            leaves=(n_ends == n_convs).cast("long"),
            saved=(n_convs - 1) * F.max("size"),
        )
    )


def _hash_terminal_ids(visits: DataFrame) -> DataFrame:
    """Sort and serialize terminal IDs in parallel bounded chunks, then hash each node's in one task."""
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("path")).cast("array<string>"), ","
    )
    return (
        visits.filter("turns_left = 0")
        .groupBy("node", F.shiftright("path", _ID_BITS_PER_PIECE).alias("piece"))
        .agg(joined_ids.cast("binary").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "piece")
        .mapInArrow(_hash_pieces, "node binary, ends_sha256 string")
    )


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[bytes, str]]:
        rows = (
            row
            for b in batches
            for row in zip(b["node"].to_pylist(), b["ids"].to_pylist())
        )
        for node, chunks in groupby(rows, itemgetter(0)):
            sha256 = hashlib.sha256(next(chunks)[1])
            for _, ids in chunks:
                sha256.update(b"," + ids)
            yield node, sha256.hexdigest()

    for rows in batched(iter_digests(), _ROW_BATCH_SIZE):
        yield pa.record_batch(list(map(list, zip(*rows))), ["node", "ends_sha256"])
