import numpy as np
import pytest

from flowsieve.operators import bootstrap
from flowsieve.operators.bootstrap import compute_confidence_intervals
from flowsieve.queries import scoring
from flowsieve.queries.inputs_sql import SCORED
from flowsieve.sources.tables import create_small_df
from tests.support import collect_sorted_rows, run_sql, reference_average_precision

SCHEMA = "run string, label int, prediction int, score double"
INTERVAL_COLUMNS = ["run", "f1_low", "f1_high", "pr_auc_low", "pr_auc_high"]


def reference_metrics(labels, predictions, scores):
    order = np.argsort(-scores)
    threshold_indices = np.flatnonzero(np.append(np.diff(scores[order]), 1))
    true_positives = np.cumsum(labels[order])[threshold_indices]
    pr_auc = (
        np.diff(true_positives, prepend=0) * true_positives / (threshold_indices + 1)
    ).sum() / max(labels.sum(), 1)
    return (
        2 * (labels & predictions).sum() / max(labels.sum() + predictions.sum(), 1),
        pr_auc,
    )


def assert_matches_reference(actual, labels, predictions, scores):
    resample_indices = np.random.default_rng(0).integers(
        len(labels), size=(3000, len(labels))
    )
    resampled_metrics = np.array(
        [
            reference_metrics(labels[idx], predictions[idx], scores[idx])
            for idx in resample_indices
        ]
    )
    point_estimates = reference_metrics(labels, predictions, scores)
    for metric, expected, values in zip(
        ["f1", "pr_auc"], point_estimates, resampled_metrics.T
    ):
        low_min, low_max, high_min, high_max = (
            np.quantile(values, [0.005, 0.06, 0.94, 0.995]) + [-1e-9, 1e-9] * 2
        )
        assert actual[metric] == pytest.approx(expected)
        assert (
            low_min <= actual[f"{metric}_low"] <= low_max
            and high_min <= actual[f"{metric}_high"] <= high_max
        )


def make_scored_runs():
    """Yield runs whose scores are all distinct, mostly tied (with rare attacks), and all tied."""
    rng = np.random.default_rng(1)
    for name, attack_rate, decimals in [
        ("fine", 0.5, 9),
        (None, 0.1, 0),
        ("constant", 0.4, -3),
    ]:
        labels = (rng.random(700) < attack_rate).astype(int)
        scores = np.round(labels + rng.normal(size=700), decimals) + 0.0
        yield name, labels, (labels + rng.normal(size=700) > 0.5).astype(int), scores


def test_intervals_match_reference_bootstrap_regardless_of_row_order(
    spark, monkeypatch
):
    monkeypatch.setattr(bootstrap, "_LEAST_BLOCK_ROWS", 100)
    rows = [
        (name, *row)
        for name, *run in make_scored_runs()
        for row in zip(*map(np.ndarray.tolist, run))
    ]
    intervals_df = compute_confidence_intervals(
        create_small_df(spark, rows, SCHEMA), ["run"]
    ).cache()
    by_run = {row.run: row for row in intervals_df.collect()}
    for name, labels, predictions, scores in make_scored_runs():
        assert_matches_reference(by_run[name], labels, predictions, scores)
        assert by_run[name].pr_auc == pytest.approx(
            reference_average_precision(labels, scores)
        )

    reordered_df = create_small_df(spark, rows[::-1], SCHEMA).repartition(5)
    assert collect_sorted_rows(
        compute_confidence_intervals(reordered_df, ["run"]), *INTERVAL_COLUMNS
    ) == collect_sorted_rows(intervals_df, *INTERVAL_COLUMNS)
    reseeded_df = compute_confidence_intervals(reordered_df, ["run"], seed=1)
    assert collect_sorted_rows(reseeded_df, *INTERVAL_COLUMNS) != collect_sorted_rows(
        intervals_df, *INTERVAL_COLUMNS
    )


def test_resample_size_equals_group_size(spark):
    rows = [
        ("attack", 1, 1, 0.5),
        ("normal", 0, 1, 0.5),
        ("both", 1, 1, 0.2),
        ("both", 0, 1, 0.9),
    ]
    intervals_df = compute_confidence_intervals(
        create_small_df(spark, rows, SCHEMA), ["run"], 0.2, resamples=450
    )
    assert collect_sorted_rows(intervals_df, *INTERVAL_COLUMNS) == [
        ("attack", 1, 1, 1, 1),
        ("both", 2 / 3, 2 / 3, 0.5, 0.5),
        ("normal", 0, 0, 0, 0),
    ]


def test_sample_intervals_match_reference_and_empty_input_returns_no_rows(
    spark, sample_dir, empty_dir
):
    valid_scores_sql = f"""
        WITH {SCORED}
        SELECT run_id, split, list(label), list(prediction), list(score) FROM scored
        WHERE prediction IS NOT NULL AND score IS NOT NULL GROUP BY run_id, split
    """
    groups = [
        list(row.values()) for row in run_sql(sample_dir, valid_scores_sql).to_pylist()
    ]
    intervals_df = scoring.metric_confidence_intervals(spark, sample_dir)
    by_group = {row[:2]: row for row in intervals_df.collect()}
    assert len(by_group) == len(groups)
    for run_id, split, *columns in groups:
        assert by_group[run_id, split].n_rows == len(columns[0])
        assert_matches_reference(by_group[run_id, split], *map(np.array, columns))
    assert scoring.metric_confidence_intervals(spark, empty_dir).isEmpty()
