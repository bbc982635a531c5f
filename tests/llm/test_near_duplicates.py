import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from flowsieve.llm import near_duplicates, queries
from flowsieve.llm.components import connected_components, merge_components
from flowsieve.llm.minhash import SimilarityConfig
from flowsieve.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from flowsieve.llm.prefix_filter import rare_shingle_buckets
from flowsieve.llm.steps import Steps
from flowsieve.sources.tables import create_small_df
from tests.llm.corpus import (
    documents,
    sort_rows,
    lower_ascii,
    make_edge_case_rows,
    make_text,
    spaced_words,
    read_sample_rows,
    windows,
)
from tests.support import get_physical_plan


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(rows, width):
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = spaced_words(lower_ascii(text))
        shingles[doc_id] = (
            set(windows(words, min(width, len(words)))) if words else set()
        )
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    posting_lists = set(map(tuple, inverted_index.values()))
    pairs = {pair for ids in posting_lists for pair in itertools.combinations(ids, 2)}
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    component_ids = reference_connected_components(shingles, edges)
    return [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n) for n in shingles
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.randrange(3)}"
    return " ".join(words)


def make_near_duplicate_rows():
    """Generate a large near-threshold cluster, a transitive chain, duplicates and boilerplate."""
    rng = random.Random(0)
    texts = [
        apply_random_edits(make_text("base", 120), rng.randrange(6), rng)
        for _ in range(90)
    ]
    texts += [
        " ".join(make_text("chain", 400).split()[n : n + 100]) for n in range(0, 300, 9)
    ]
    texts += [
        make_text("copy").upper() if n % 2 else make_text("copy") for n in range(40)
    ]
    texts += [f"{make_text('passage', 70)} {make_text(n, 5 + n)}" for n in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block_bytes", [20_000, 1 << 20])
def test_groups_match_reference_for_any_block_size(spark, no_broadcasts, block_bytes):
    groups_df = group_near_duplicates(
        documents(spark, make_near_duplicate_rows()), SimilarityConfig(4), block_bytes
    )
    assert sort_rows(groups_df.collect()) == sort_rows(
        reference_duplicate_groups(make_near_duplicate_rows(), 4)
    )


def test_applies_exact_jaccard_threshold_and_handles_edge_cases(spark):
    words = [f"w{n}" for n in range(300)]
    spans = [(0, 104), (0, 84), (150, 254), (150, 233)]
    rows = [(n, " ".join(words[start:end])) for n, (start, end) in enumerate(spans)]
    rows += [
        (10, "A b"),
        (11, " a\nB "),
        (12, "a b c"),
        (13, "É"),
        (14, "é"),
        (15, ""),
        (16, None),
    ]
    rows += [(17, make_text("no id")), (18, make_text("long", 29_000))]
    docs_df = documents(spark, rows + make_edge_case_rows())
    actual = group_near_duplicates(docs_df).collect()
    assert len(actual) == len(rows + make_edge_case_rows())
    duplicates = {row.doc_id: row.component_id for row in actual if not row.kept}
    assert duplicates == {1: 0, 11: 10, 905: 18, None: 17}
    shingle_counts = {row.doc_id: row.n_shingles for row in actual}
    assert [shingle_counts[n] for n in (0, 1, 3, 10, 15, 16, 902)] == [
        100,
        80,
        79,
        1,
        0,
        0,
        0,
    ]

    deduped_df = drop_near_duplicates(docs_df)
    expected = {
        row for row in rows + make_edge_case_rows() if row[0] not in (1, 11, 905)
    }
    expected.remove((None, make_text("no id")))
    assert deduped_df.columns == docs_df.columns
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_keeps_one_row_per_group_with_duplicate_null_and_string_ids(
    spark, no_broadcasts
):
    a, b, c, d, e = (make_text(seed) for seed in "abcde")
    rows = [
        ("x", a),
        ("y", a),
        ("y", b),
        (None, c + " more"),
        ("z", c),
        *[(None, d)] * 50,
    ]
    rows += [("w", e), ("w", e + " more")]
    docs_df = create_small_df(spark, rows, "doc_id string, text string").repartition(3)
    actual = [
        (n, text.removesuffix(" more"))
        for n, text in drop_near_duplicates(docs_df).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        [("x", a), ("y", b), ("z", c), (None, d), ("w", e)]
    )


def test_similar_texts_share_rare_shingle_in_at_least_one_prefix(spark):
    rng = random.Random(1)
    shingle_sets = [
        set(rng.sample("abcdefghijkl", rng.randrange(1, 12))) for _ in range(300)
    ]
    texts_df = create_small_df(
        spark, enumerate(map(" ".join, shingle_sets)), "node long, text string"
    )
    buckets = defaultdict(set)
    prefix_buckets = defaultdict(set)
    with Steps() as steps:
        for row in rare_shingle_buckets(texts_df, SimilarityConfig(1), steps).collect():
            buckets[row.node].add(row.bucket)
            prefix_buckets[row.node].update([row.bucket] * (row.reach >= row.size))
    for (m, a), (n, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if 5 * len(a & b) >= 4 * len(a | b):
            assert prefix_buckets[m] & buckets[n] or prefix_buckets[n] & buckets[m]


def test_shingles_common_to_all_texts_are_not_exploded(spark):
    plans = []

    class PlanRecordingSteps(Steps):
        def store(self, df, purpose):
            plans.append(get_physical_plan(df))
            return super().store(df, purpose)

    template = " ".join(f"w{k}" for k in range(18))
    rows = [(n, f"{template} pair{n // 2} own{n}") for n in range(200)]
    texts_df = create_small_df(spark, rows, "node long, text string").repartition(5)
    with PlanRecordingSteps() as steps:
        actual = rare_shingle_buckets(texts_df, SimilarityConfig(1), steps).collect()
    expected = [(n, 20, reach) for n in range(200) for reach in (16, 18, 20, 22)]
    assert sorted((row.node, row.size, row.reach) for row in actual) == expected
    assert Counter(Counter(row.bucket for row in actual).values()) == {2: 100, 200: 3}
    assert plans and not any(
        re.search("Generate .*holders|Window", plan) for plan in plans
    )


@pytest.mark.parametrize(("own_words", "texts_moved"), [(100, 2), (16, 700)])
def test_templated_pages_avoid_cross_block_comparisons(
    spark, monkeypatch, own_words, texts_moved
):
    row_counts = Counter()

    class RowCountingSteps(Steps):
        def store(self, df, purpose):
            df = super().store(df, purpose)
            row_counts[purpose] += (
                df.count() if purpose in ("survivors", "bucket-parts") else 0
            )
            return df

    monkeypatch.setattr(near_duplicates, "Steps", RowCountingSteps)
    monkeypatch.setattr(near_duplicates, "_CROWD", 2)
    suffixes = [" ".join(f"w{n}-{k}" for k in range(own_words)) for n in range(600)]
    rows = [
        (n, f"{make_text('template', 100)} {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    rows.append((600, rows[77][1] + " more"))
    groups_df = group_near_duplicates(documents(spark, rows), block_bytes=200_000)
    assert [row[::2] for row in groups_df.filter("NOT kept").collect()] == [(600, 77)]
    assert (
        2 <= row_counts["survivors"] <= texts_moved and row_counts["bucket-parts"] < 200
    )


def test_minhash_bounds_false_negatives_at_threshold_and_prunes_dissimilar_pairs():
    config = SimilarityConfig()

    def prune_probability(jaccard, n_hashes, min_matches):
        p = jaccard + (1 - jaccard) / 256
        return sum(
            math.comb(n_hashes, n) * p**n * (1 - p) ** (n_hashes - n)
            for n in range(min_matches)
        )

    cutoffs = list(zip(itertools.count(32, 32), config.least_matches))
    lsh_miss_probability = (1 - 0.8**config.band_rows) ** config.bands
    assert (
        lsh_miss_probability
        + sum(prune_probability(0.8, *cutoff) for cutoff in cutoffs)
        < 2 * config.miss_probability
    )
    assert (
        prune_probability(0.2, *cutoffs[0]) > 0.95
        and prune_probability(0.55, *cutoffs[-1]) > 0.99
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = list(itertools.pairwise(rng.sample(range(100), 100)))
    edges += [(999, n) for n in range(100, 300)] + [(5, 5)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Steps() as steps:
        actual = connected_components(
            create_small_df(spark, edges, "a long, b long"), steps
        ).collect()
    assert sorted(actual) == sorted(
        (n, root) for n, root in component_ids.items() if n != root
    )


def test_incremental_component_merge_matches_full_recompute(spark):
    rng = random.Random(2)
    assignments = [(n, 40) for n in range(100, 300)] + [
        (n, n % 60) for n in range(300, 500)
    ]
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(40)] + [
        (40, 3),
        (3, 40),
    ]
    component_ids = reference_connected_components(range(500), assignments + edges)
    components_df = create_small_df(spark, assignments, "node long, component long")
    with Steps() as steps:
        merged_df = merge_components(
            components_df, create_small_df(spark, edges, "a long, b long"), steps
        )
        assert sorted(merged_df.collect()) == [
            (n, root) for n, root in component_ids.items() if n > root
        ]
        unchanged_df = merge_components(
            components_df, create_small_df(spark, [], "a long, b long"), steps
        )
        assert sorted(unchanged_df.collect()) == assignments


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_sample_documents_match_reference(spark, sample_dir):
    actual = queries.near_duplicate_groups(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(
        reference_duplicate_groups(read_sample_rows(sample_dir), 4)
    )
