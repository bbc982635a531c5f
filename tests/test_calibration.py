import random

import numpy as np
import pytest

from flowsieve.operators.calibration import calibrate
from flowsieve.queries import scoring
from flowsieve.sources.tables import create_small_df
from tests.support import collect_sorted_rows

SCORED_SCHEMA = "run_id long, flow_id long, split string, label int, score double"


def reference_isotonic_fit(rows):
    """Fit isotonic regression with the max-min formula over the intervals containing each score."""
    scores = sorted({score for *_, score in rows})
    labels = [
        [label for *_, label, row_score in rows if row_score == score]
        for score in scores
    ]
    indices = range(len(scores))
    means = {
        (a, b): np.mean(sum(labels[a : b + 1], []))
        for a in indices
        for b in indices[a:]
    }
    return scores, [
        max(min(means[a, b] for b in indices[i:]) for a in range(i + 1))
        for i in indices
    ]


def test_calibration_interpolates_and_clamps_out_of_range_scores(spark):
    val_pairs = [(0, 0.1), (1, 0.2), (0, 0.3), (1, 0.5)]
    rows = [(1, n, "val", *pair) for n, pair in enumerate(val_pairs)]
    rows += [
        (1, 10 + n, "test", 1, score) for n, score in enumerate([0.0, 0.25, 0.4, 1.0])
    ]
    rows += [(1, 20, "train", 0, 0.9), (2, 0, "val", 1, 0.5), (2, 10, "test", 0, 0.5)]
    rows += [(3, 10, "test", 0, 0.5)]
    calibrated_df = calibrate(create_small_df(spark, rows, SCORED_SCHEMA))
    actual = collect_sorted_rows(calibrated_df, "flow_id", "calibrated", "deployed")
    assert [row[1] for row in actual] == pytest.approx(
        [0, 0.5, 0.5, 1, 0, 0.5, 0.75, 1]
    )
    assert [row[2] for row in actual] == pytest.approx(
        [0, 0.01, 0.01, 1, 0, 0.01, 3 / 102, 1]
    )


def test_distributed_isotonic_fit_matches_reference(spark, no_broadcasts):
    rng, rows = random.Random(3), []
    for run_id, slope in enumerate([1, -1, 0.3]):
        for flow_id in range(200):
            score = (
                round(rng.random(), 2) if flow_id % 3 == 0 else rng.randrange(30) / 30
            )
            label = int(rng.random() < 0.5 + slope * (score - 0.5))
            rows.append(
                (run_id, flow_id, "val" if flow_id % 3 else "test", label, score)
            )
    fits = [
        reference_isotonic_fit([row for row in rows if row[:3:2] == (run, "val")])
        for run in range(3)
    ]
    actual = collect_sorted_rows(calibrate(create_small_df(spark, rows, SCORED_SCHEMA)))
    assert [row[:5] for row in actual] == rows
    assert [row[5] for row in actual] == pytest.approx(
        [np.interp(r[4], *fits[r[0]]) for r in rows]
    )


def test_mean_calibrated_val_score_equals_attack_rate(spark, sample_dir, empty_dir):
    val_df = scoring.calibrate_run_scores(spark, sample_dir).filter("split = 'val'")
    means = val_df.groupBy("run_id").avg("label", "calibrated").collect()
    assert means and all(row[1] == pytest.approx(row[2]) for row in means)
    assert scoring.calibrate_run_scores(spark, empty_dir).isEmpty()
