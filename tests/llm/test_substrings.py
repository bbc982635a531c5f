import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from flowsieve.llm import expressions, queries, substrings
from flowsieve.llm.substrings import remove_repeated_spans
from flowsieve.sources.tables import create_small_df
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    make_text,
    spaced_words,
    read_sample_rows,
    windows,
)


def deduplicated(rows, window):
    kmer_counts = Counter(
        kmer for _, text in rows for kmer in windows(spaced_words(text), window)
    )
    for doc_id, text in rows:
        words = spaced_words(text)
        repeat_starts = [
            n for n, kmer in enumerate(windows(words, window)) if kmer_counts[kmer] > 1
        ]
        removed_positions = {
            start + n for start in repeat_starts for n in range(window)
        }
        remaining_words = [
            word for n, word in enumerate(words) if n not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), sorted(
            removed_positions
        ), remaining_words


def assert_matches_reference(spark, rows, window):
    actual = [
        (
            *row[:3],
            [n for span in row.spans for n in range(*span)],
            spaced_words(row.text),
        )
        for row in remove_repeated_spans(documents(spark, rows), window).collect()
    ]
    assert sort_rows(actual) == sort_rows(deduplicated(rows, window))


def make_cyclic_graph_rows():
    """Return rows with a small vocabulary, so their k-mer graph has many branches and cycles."""
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(50)))) for n in range(60)]
    return rows + [
        (70, "z " * 60),
        (71, "p q r " * 20),
        (72, make_text(1, 30) + " " + make_text(1, 20)),
    ]


@pytest.mark.parametrize("window", [1, 7])
def test_handles_branches_and_cycles(spark, window):
    assert_matches_reference(spark, make_cyclic_graph_rows(), window)


@pytest.mark.parametrize("bits", [2, 9])
def test_edge_hash_collisions_do_not_change_results(spark, monkeypatch, bits):
    monkeypatch.setattr(substrings, "_EDGE_BITS", bits)
    assert_matches_reference(spark, make_cyclic_graph_rows(), 7)


def test_handles_edge_case_rows_duplicates_and_widely_shared_passage(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(substrings, "_LANES", 3)
    hot_key_rows = [
        (n, f"{make_text(n, n % 9)} {make_text('hot', 50)} {make_text(-n, 40)}")
        for n in range(1, 150)
    ]
    duplicate_rows = [(n, make_text("copy", 34 + n % 2)) for n in range(200, 240)]
    boundary_rows = [
        (300 + n, f"a{n} {make_text(n // 2 / 7, 34 + n // 2)} b{n}") for n in range(4)
    ]
    assert_matches_reference(
        spark, make_edge_case_rows() + hot_key_rows + duplicate_rows + boundary_rows, 35
    )


def test_heavily_duplicated_rows_match_reference(spark, monkeypatch):
    monkeypatch.setattr(expressions, "_COPIES_AT_ONCE", 3_000)
    rows = [(1, make_text("same", 40))] * 10_000 + [
        (None, make_text("same", 50))
    ] * 10_000
    assert_matches_reference(
        spark, [*rows, (2, make_text("same", 60)), (3, None), (3, ""), (3, "")], 35
    )


def test_supports_string_ids(spark):
    docs = create_small_df(
        spark, [("a", "x y z"), ("b", "w x y")], "doc_id string, text string"
    )
    deduplicated_df = remove_repeated_spans(docs, 2).select("doc_id", "text")
    assert dict(deduplicated_df.collect()) == {"a": "z", "b": "w"}


def test_hot_key_gets_new_salts_across_batches():
    assigner = substrings._SaltAssigner(np.int64)
    salts = np.array([assigner.deal(np.array([7, 7, 7, 100 + n])) for n in range(8)])
    assert Counter(salts[:, :3].ravel().tolist()) == dict.fromkeys(range(6), 4)
    assert not salts[:, 3].any()


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " a\tb  X Y\nZ c\r\nd "),
        (2, "X  Y Z"),
        (3, " untouched \n"),
        (4, None),
    ]
    deduplicated_df = remove_repeated_spans(documents(spark, rows), 3).select(
        "doc_id", "text"
    )
    assert dict(deduplicated_df.collect()) == {
        1: "a\tb\nc\r\nd",
        2: "",
        3: " untouched \n",
        4: None,
    }


def test_empty_table(spark):
    assert_matches_reference(spark, [], 35)


def test_sample_documents(spark, sample_dir):
    expected = [
        (*row[:3], hashlib.sha256(" ".join(row[4]).encode()).hexdigest())
        for row in deduplicated(read_sample_rows(sample_dir), 35)
    ]
    actual = queries.repeated_span_removal(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(expected)
