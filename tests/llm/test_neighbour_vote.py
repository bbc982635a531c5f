"""Tests for the k-NN quality classifier, using synthetic clean and corrupted texts."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowsieve.llm import latent, queries
from flowsieve.llm.neighbour_vote import KnnClassifier, fit_knn_classifier
from flowsieve.sources.tables import create_small_df
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    make_text,
    spaced_words,
    windows,
)
from tests.support import get_physical_plan

TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:12] for _ in range(7)),
]
ROWS = [
    (n, TEXT_CORRUPTIONS[n % 3](make_text(n)) if n % 2 else make_text(n))
    for n in range(120)
]
QUALITY_LABELS = [(n, 1 - n % 2) for n in range(80)]


def labels(spark, label_rows):
    return create_small_df(spark, label_rows, "doc_id long, quality int")


def reference_vote(model, text):
    vector = model.space.embed(pa.array([text], pa.string()))[0].tolist()
    similarities = [
        sum(a * b for a, b in zip(vector, example))
        for example in model.vectors.tolist()
    ]
    cutoff = sorted(similarities)[-model.neighbours :][0]
    votes = [
        (s, label)
        for s, label in zip(similarities, model.labels)
        if s >= cutoff and s > 0
    ]
    if not votes:
        return model.labels.mean()
    return sum(weight * label for weight, label in votes) / sum(
        weight for weight, _ in votes
    )


def test_scores_match_reference_and_classify_unseen_texts(spark):
    rows = ROWS + make_edge_case_rows()
    model = fit_knn_classifier(
        documents(spark, rows), labels(spark, QUALITY_LABELS), neighbours=5
    )
    scored = model.score(documents(spark, rows)).select("doc_id", "score").collect()
    expected = [
        (doc_id, round(float(reference_vote(model, text)), 9)) for doc_id, text in rows
    ]
    assert sort_rows(
        (doc_id, round(score, 9)) for doc_id, score in scored
    ) == sort_rows(expected)
    scores = dict(scored)
    assert [round(scores[n]) for n in range(80, 120)] == [1, 0] * 20
    assert scores[900] == scores[901] == scores[902] == 0.5


def test_latent_space_matches_svd_of_full_corpus(spark):
    space = latent.fit_latent_space(documents(spark, [*ROWS, (None, None)]), 3)
    terms = latent.term_vectors(pa.array([text for _, text in ROWS]))
    idf = 1 + np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0)))
    expected = np.linalg.svd((terms - terms.mean(axis=0)) * idf).Vh[:3]
    actual = space.directions[:, ::-1] / idf[:, None]
    cosines = expected @ actual / np.linalg.norm(actual, axis=0)
    assert np.abs(cosines) == pytest.approx(np.eye(3), abs=1e-3)


def test_repetition_and_layout_features_match_reference_counts():
    texts = [
        "a b a b A b\nc\n\nd e f",
        make_text(1, 300) * 2,
        *(text for _, text in make_edge_case_rows()[:5]),
    ]
    for text, terms in zip(texts, latent.term_vectors(pa.array(texts))):
        words = [word.encode().lower() for word in spaced_words(text)]
        gaps = [
            words[:n][::-1].index(w) + 1 if w in words[:n] else 0
            for n, w in enumerate(words)
        ]
        trigram_counts = Counter(windows(words, 3))
        line_lengths = [len(spaced_words(line)) for line in (text or "").split("\n")]
        features = (
            gaps,
            [trigram_counts[t] for t in windows(words, 3)],
            np.repeat(line_lengths, line_lengths).tolist(),
        )
        for values, actual in zip(features, terms[-48:].reshape(3, 16)):
            counts = np.bincount([value.bit_length() for value in values], minlength=16)
            assert list(actual) == list(
                np.rint(np.sqrt(counts / max(len(values), 1)) * 255)
            )


def test_vote_includes_ties_with_kth_neighbour():
    vectors = np.array([[10, 0], [6, 8], [6, -8], [5, 0], [-10, 0]])
    model = KnnClassifier(None, vectors, np.array([1.0, 0, 1, 0, 0]), neighbours=2)
    assert list(model.vote(np.array([[1, 0], [0, 0]]))[0]) == [16 / 22, 0.4]


def test_model_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, ROWS + [(7, make_text(f"shared id {n}")) for n in range(40)]
    )
    a, b = (
        fit_knn_classifier(
            partitioned_df, labels(spark, QUALITY_LABELS), max_examples=20
        )
        for partitioned_df in (docs_df.coalesce(1), docs_df.repartition(7))
    )
    assert a.vectors.shape == (20, 48)
    assert np.array_equal(a.vectors, b.vectors) and np.array_equal(a.labels, b.labels)
    input_df = create_small_df(
        spark, [("any id", "any text")], "doc_id string, text string"
    )
    assert "Exchange" not in get_physical_plan(a.score(input_df))
    assert a.score(input_df).first().doc_id == "any id"


def test_deduplicates_examples_and_ignores_null_or_unmatched_labels(spark):
    docs_df = documents(spark, [(n, make_text("copy")) for n in range(5)])
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 0),
        (4, None),
        (None, 1),
        (99, 1),
    ]
    assert list(fit_knn_classifier(docs_df, labels(spark, label_rows)).labels) == [
        1.5 / 4
    ]


def test_empty_model_scores_one_half_and_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, ROWS[:2])
    empty_df = documents(spark, [])
    empty_model = fit_knn_classifier(empty_df, labels(spark, QUALITY_LABELS))
    assert [row.score for row in empty_model.score(docs_df).collect()] == [0.5, 0.5]
    assert empty_model.score(empty_df).isEmpty()


def test_predicts_holdout_set_without_label_leakage(spark, sample_dir, tmp_path):
    ground_truth = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    holdout = {
        r["doc_id"]: r["quality"]
        for r in ground_truth
        if zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0
    }
    scored = queries.quality_scores(spark, sample_dir).collect()
    correct = [
        row.predicted == holdout[row.doc_id] for row in scored if row.doc_id in holdout
    ]
    assert all(row.held_out for row in scored if row.doc_id in holdout)
    assert sum(correct) / len(correct) > 0.95

    flipped = [
        r | {"quality": r["quality"] ^ (r["doc_id"] in holdout)} for r in ground_truth
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert sort_rows(
        queries.quality_scores(spark, str(tmp_path)).collect()
    ) == sort_rows(scored)
