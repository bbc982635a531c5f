import hashlib
import random
from collections import defaultdict

import pytest

from flowsieve.llm import decontamination, queries
from flowsieve.llm.decontamination import drop_contaminated, find_contamination
from flowsieve.sources.tables import create_small_df
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    plain_words,
    make_text,
    read_sample_rows,
    windows,
)


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def reference_contamination(rows, items, window=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := plain_words(text):
            for ngram in windows(words, min(window, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = plain_words(text)
        hit_positions = set()
        item_ids = set()
        for width in widths:
            for start, ngram in enumerate(windows(words, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(hit_positions), sorted(hit_positions), sorted(
            item_ids - {None}
        )


def assert_matches_reference(spark, rows, items, window=10, **options):
    actual_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), window, **options
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        reference_contamination(rows, items, window)
    )


def make_random_texts(seed, count, lengths):
    rng = random.Random(seed)
    return [
        (n, " ".join(rng.choices("abB", k=rng.choice(lengths)))) for n in range(count)
    ]


@pytest.mark.parametrize(("window", "gram"), [(10, 7), (10, 1), (9, 12)])
def test_finds_all_shared_ngrams_among_near_matches(spark, window, gram):
    rows = make_random_texts(0, 120, range(80))
    items = make_random_texts(1, 12, [8, 9, 10, 11, 20])
    assert_matches_reference(spark, rows, items, window, gram=gram)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    long_words = make_text("long", 30_000).split()
    items = [
        (1, " ".join(long_words[-10:]).title().replace(" ", ", ")),
        (2, " ".join(long_words[500:509] + ["never"])),
        (3, "ONE!"),
        (3, "ONE!"),
        (4, None),
        (5, "?!"),
        (None, make_text("no id", 15)),
        (6, make_text("this", 11)),
    ]
    assert_matches_reference(spark, make_edge_case_rows(), items)

    docs_df = documents(spark, make_edge_case_rows())
    clean_df = drop_contaminated(docs_df, benchmark(spark, items))
    expected = [
        row
        for row, result in zip(
            make_edge_case_rows(), reference_contamination(make_edge_case_rows(), items)
        )
        if not result[2]
    ]
    assert (
        len(expected) == len(make_edge_case_rows()) - 4
        and clean_df.columns == docs_df.columns
    )
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(expected)


def test_handles_benchmark_too_large_to_prefilter_or_broadcast(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(decontamination, "_SCREEN_POWERS", (0, 0))
    rows = [
        (n, f"{make_text(n, 20)} {make_text('hot', 12) if n % 3 else ''}")
        for n in range(90)
    ]
    assert_matches_reference(
        spark, rows, [(1, make_text("hot", 30)), (2, make_text("cold", 900))]
    )


def test_repeated_ngrams_do_not_cause_join_explosion(spark):
    assert_matches_reference(spark, [(1, "a " * 20_000)], [(1, "a " * 20_000)])


def test_boilerplate_phrase_does_not_generate_candidate_pairs(spark, monkeypatch):
    join_row_counts = []
    original_join = decontamination.balanced_join

    def spy_on_join(*args):
        join_row_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(decontamination, "balanced_join", spy_on_join)
    phrase = "which of the following statements is true about"
    rows, items = (
        [(n, f"{side}{n} a{side} {phrase} b{side} {side}{n}") for n in range(1000)]
        for side in "xy"
    )
    assert_matches_reference(spark, [*rows, items[7]], items)
    assert 500 < max(join_row_counts) <= 2 * len(rows) + 3


def test_empty_tables(spark):
    assert_matches_reference(spark, [], [(1, make_text(1))])
    assert_matches_reference(spark, [(1, make_text(1))], [])


def test_sample_documents_match_reference(spark, sample_dir):
    expected = []
    for doc_id, n_words, n_hits, _, item_ids in reference_contamination(
        read_sample_rows(sample_dir), read_sample_rows(sample_dir, "benchmark")
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((doc_id, n_words, n_hits, len(item_ids), digest, n_hits > 0))
    actual = queries.benchmark_contamination(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(expected) and any(
        row.contaminated for row in actual
    )
