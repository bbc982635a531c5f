"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowsieve.llm import centroids
from flowsieve.llm.prefix_trie import build_prefix_trie
from flowsieve.session import setting
from flowsieve.sources.tables import create_small_df
from tests.llm.corpus import sort_rows


def make_turns_df(spark, rows):
    turns_df = create_small_df(
        spark, rows, "conv_id long, turn int, role string, text string"
    )
    conflicting_columns = ["path", "node", "digest", "size", "block", "depth", "a.b"]
    return turns_df.repartition(3).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("mine"))
    )


def flatten_conversations(conversations):
    return [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


def collect_trie_rows(trie_df):
    return sort_rows(trie_df.drop("node", "parent", "n_ends").collect())


def reference_trie(conversations):
    """Build the expected trie rows by inserting each conversation, then aggregating bottom-up."""
    nodes, node_ids = [], {}
    for conv_id, turns in sorted(conversations.items()):
        current_id = None
        for depth, turn in enumerate([("", ""), *turns]):
            if (current_id, turn) not in node_ids:
                node_ids[current_id, turn] = len(nodes)
                nodes.append(
                    defaultdict(list, parent=current_id, depth=depth, size=len(turn[1]))
                )
            current_id = node_ids[current_id, turn]
            nodes[current_id]["members"].append(conv_id)
        nodes[current_id]["ends"].append(str(conv_id))
    rows = []
    for node in reversed(nodes):
        parent = (
            defaultdict(list, members=[None])
            if node["depth"] == 0
            else nodes[node["parent"]]
        )
        n_leaves = sum(node["leaves"]) or 1
        saved_chars = sum(node["saved"]) + (len(node["members"]) - 1) * node["size"]
        parent["leaves"].append(n_leaves)
        parent["saved"].append(saved_chars)
        node_key = node["members"][0], node["depth"], parent["members"][0]
        ends_digest = hashlib.sha256(",".join(node["ends"]).encode()).hexdigest()
        rows.append(
            (
                *node_key,
                len(node["members"]),
                len(node["leaves"]),
                n_leaves,
                saved_chars,
                ends_digest,
            )
        )
    return sort_rows(rows)


@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(1, 9), st.integers(-9, 9)), max_size=80
    )
)
def test_decomposition_computes_subtree_sums_in_logarithmic_depth(nodes):
    parents = np.array(
        [max(n - 1 - offset, -1) for n, (offset, _, _) in enumerate(nodes)], dtype=int
    )
    node_values = np.array([node[1:] for node in nodes], dtype=int).reshape(-1, 2)
    expected = node_values.copy()
    for node in reversed(np.flatnonzero(parents >= 0)):
        expected[parents[node]] += expected[node]
    totals, levels = centroids.decompose(parents, expected[:, 0], node_values)
    assert np.array_equal(totals, expected)
    assert levels <= math.log2(expected[:, 0].max(initial=1)) + 1


@pytest.mark.parametrize("task_nodes", [25, 4096])
def test_trie_matches_reference_regardless_of_component_splits(
    spark, monkeypatch, no_broadcasts, task_nodes
):
    rng = random.Random(3)
    turn_pool = [("user", "hi")] * 6 + [
        ("user", "héllo 😀"),
        ("assistant", "hi"),
        ("use", "rhi"),
    ]
    conversations = {
        n * 977 - 9000: rng.choices(turn_pool, k=n % 9 + 1) for n in range(120)
    }
    original_decompose = centroids.decompose

    def decompose_with_size_check(parents, subtree_weights, node_values):
        assert np.bincount(centroids._find_roots(parents)).max() <= task_nodes
        return original_decompose(parents, subtree_weights, node_values)

    monkeypatch.setattr(centroids, "decompose", decompose_with_size_check)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        trie_df = build_prefix_trie(
            make_turns_df(spark, flatten_conversations(conversations)),
            task_nodes=task_nodes,
        )
    assert collect_trie_rows(trie_df) == reference_trie(conversations)


def test_handles_multi_block_and_heavily_duplicated_conversations(spark):
    long_turns = [("user", str(n % 7)) for n in range(9_000)]
    conversations = {n: long_turns[:1] for n in range(10_000)} | {
        5: long_turns,
        6: long_turns[:700],
    }
    with setting(spark, "spark.sql.shuffle.partitions", "12"):
        trie_df = build_prefix_trie(
            make_turns_df(spark, flatten_conversations(conversations))
        )
    assert collect_trie_rows(trie_df) == reference_trie(conversations)


def test_handles_nulls_duplicate_rows_long_texts_and_empty_conversations(spark):
    long_text = "x" * 300_000
    rows = [(1, 5, "user", long_text), (1, None, None, None), (2, -3, "", "")]
    rows += [(2, 0, "user", long_text + "y")]
    rows += [(3, 1, "user", "again")] * 2 + [(None, 0, "user", "nobody's")]
    conv_ids_df = create_small_df(
        spark, [(1,), (10,), (9,), (9,), (None,)], "conv_id int"
    )
    assert collect_trie_rows(
        build_prefix_trie(make_turns_df(spark, rows), conv_ids_df)
    ) == reference_trie(
        {
            1: [("", ""), ("user", long_text)],
            2: [("", ""), ("user", long_text + "y")],
            3: [("user", "again")] * 2,
            9: [],
            10: [],
        }
    )


def test_tied_turns_sort_deterministically_and_empty_input_yields_no_nodes(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    assert [
        row.n_convs for row in build_prefix_trie(make_turns_df(spark, rows)).collect()
    ] == [2] * 3
    assert build_prefix_trie(make_turns_df(spark, [])).isEmpty()
