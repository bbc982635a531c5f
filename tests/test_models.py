"""Tests for model performance on holdout data and for optimality of the logistic regression fit."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsieve import STORED_FLOWS, ColumnRoles
from flowsieve.features import FeatureEncoder
from flowsieve.models.detector import KINDS
from flowsieve.models.families import predict_families
from flowsieve.models.logistic import ConvergenceError, fit_logistic
from flowsieve.models.reliance import compute_permutation_importance
from flowsieve.plans.train import Experiment, load_detector
from flowsieve.queries import streams, training
from flowsieve.queries.inputs import create_experiment, read_train_split
from flowsieve.sources.tables import read_table, create_small_df
from tests.support import (
    read_published_json,
    collect_sorted_rows,
    reference_average_precision,
)


def assert_beats_baseline(rows, score_col="score"):
    """Assert that average precision clearly beats chance and F1 beats the all-positive baseline."""
    labels = [row.label for row in rows]
    scores = [row[score_col] for row in rows]
    assert all(0 <= score <= 1 for score in scores)
    prevalence = sum(labels) / len(labels)
    assert reference_average_precision(labels, scores) > prevalence + 0.1
    flagged = [
        label for label, score in zip(labels, scores, strict=True) if score >= 0.5
    ]
    assert 2 * sum(flagged) / (len(flagged) + sum(labels)) > 2 * prevalence / (
        1 + prevalence
    )


@pytest.mark.parametrize(
    "query",
    [
        training.train_logistic_detector,
        training.train_neural_detector,
        training.train_forest_detector,
        training.train_boosted_detector,
    ],
)
def test_detectors_beat_baseline_on_val_and_test(spark, sample_dir, query):
    rows = query(spark, sample_dir).collect()
    holdout = read_table(spark, sample_dir, "flow_splits").filter("split != 'train'")
    assert sorted(row[:3] for row in rows) == collect_sorted_rows(
        holdout, "flow_id", "split", "label"
    )
    assert all(row.prediction == (row.score >= 0.5) for row in rows)
    for split in ("val", "test"):
        assert_beats_baseline([row for row in rows if row.split == split])


@pytest.fixture(scope="module")
def awkward_experiment(spark, awkward_dir):
    return create_experiment(spark, awkward_dir)


@pytest.mark.parametrize("kind", KINDS)
def test_reloaded_detector_scores_match_without_id_label_or_leakage_columns(
    spark, awkward_experiment, tmp_path, kind
):
    splits = awkward_experiment.splits
    params = {} if kind in ("logistic", "forest") else {"maxIter": 3}
    detector = awkward_experiment.train(kind, str(tmp_path), **params)
    inference_df = splits.drop("label", *STORED_FLOWS.leaks).withColumnRenamed(
        "flow_id", "other"
    )
    scores = collect_sorted_rows(detector.score(splits), "flow_id", "score")
    assert (
        collect_sorted_rows(
            load_detector(spark, str(tmp_path)).score(inference_df), "other", "score"
        )
        == scores
    )
    assert all(0 <= score <= 1 for _, score in scores)


@pytest.mark.parametrize("kind", ["logistic", "forest"])
def test_training_without_attacks_predicts_no_positives(
    spark, awkward_experiment, tmp_path, kind
):
    benign_df = awkward_experiment.splits.withColumn("label", F.lit(0))
    experiment = Experiment(benign_df, awkward_experiment.artifacts_dir, STORED_FLOWS)
    scores = experiment.evaluate(
        experiment.train(kind, f"{tmp_path}/model"), f"{tmp_path}/scores"
    )
    assert scores.filter("score IS NULL OR prediction = 1").isEmpty()
    metrics = read_published_json(spark, tmp_path / "scores", "metrics.json")
    assert [row["split"] for row in metrics] == ["test", "val"]
    assert all(row["f1"] == row["baseline_f1"] == 0 for row in metrics)


def test_empty_training_set_warns_and_yields_constant_scores(
    spark, awkward_experiment, tmp_path
):
    holdout = awkward_experiment.splits.filter("split != 'train'")
    experiment = Experiment(holdout, awkward_experiment.artifacts_dir, STORED_FLOWS)
    with pytest.warns(UserWarning, match="no training rows"):
        experiment.train("forest", str(tmp_path))
    assert set(
        collect_sorted_rows(load_detector(spark, str(tmp_path)).score(holdout), "score")
    ) == {(0.5,)}


def test_leakage_columns_inflate_average_precision(spark, sample_dir):
    rows = training.train_leak_ablation(spark, sample_dir).collect()
    assert_beats_baseline(rows)
    _, _, labels, scores, leaky_scores = zip(*rows, strict=True)
    assert reference_average_precision(
        labels, leaky_scores
    ) > reference_average_precision(labels, scores)


def test_only_best_forest_on_val_is_evaluated_on_test(spark, sample_dir):
    rows = training.tune_detector_on_val(spark, sample_dir).collect()
    val = {
        d: [r for r in rows if (r.max_depth, r.split) == (d, "val")] for d in (4, 8, 12)
    }
    best_depth = max(
        val,
        key=lambda d: reference_average_precision(
            [r.label for r in val[d]], [r.score for r in val[d]]
        ),
    )
    assert {row.max_depth for row in rows if row.chosen or row.split == "test"} == {
        best_depth
    }
    assert_beats_baseline([row for row in rows if row.split == "test"])


def test_family_classifier_beats_majority_class_baseline(spark, sample_dir):
    rows = training.train_family_classifier(spark, sample_dir).collect()
    assert len(rows) == read_table(spark, sample_dir, "flows_test").count()
    families = [row.family for row in rows if row.family is not None]
    n_correct = sum(row.family == row.predicted_family for row in rows)
    assert n_correct > max(map(families.count, set(families))) + 0.1 * len(families)


def test_stream_scores_each_flow_once_and_beats_baseline(spark, sample_dir):
    rows = streams.stream_detect_attacks(spark, sample_dir).collect()
    flows = read_table(spark, sample_dir, "flow_feed").select("id", "label").distinct()
    assert sorted(row[:2] for row in rows) == collect_sorted_rows(flows)
    assert_beats_baseline([row for row in rows if row.label is not None])


def assert_optimal(features, labels, weights):
    """Assert that the objective is near the dual lower bound given by the fitted probabilities."""
    signs = 1 - 2 * labels
    neg_margins = signs * (weights[0] + features @ weights[1:])
    losses = np.logaddexp(0, neg_margins)
    error_probs = np.exp(neg_margins - losses)
    entropy = (losses - error_probs * neg_margins).sum()
    gradient = features.T @ (signs * error_probs)
    assert abs(signs @ error_probs) < 0.5
    assert losses.sum() + weights[1:] @ weights[1:] / 2 <= 1.005 * (
        entropy - gradient @ gradient / 2
    )


def test_logistic_weights_are_optimal_on_flow_data(spark, sample_dir):
    train = read_train_split(spark, sample_dir)
    transformer = FeatureEncoder("preprocess_linear", STORED_FLOWS).fit(train)
    examples = collect_sorted_rows(transformer.with_array(train), "features", "label")
    features, labels = zip(*examples, strict=True)
    weight_rows = collect_sorted_rows(training.fit_logistic_weights(spark, sample_dir))
    positions, names, weights = zip(*weight_rows, strict=True)
    assert list(names) == [
        "intercept",
        *(feature.name for feature in transformer.features),
    ]
    assert positions[0] == -1
    assert_optimal(np.array(features), np.array(labels), np.array(weights))


def test_logistic_fit_converges_with_extreme_outliers_and_collinear_features(spark):
    rng = np.random.default_rng(4)
    features = rng.normal(size=(3000, 4))
    labels = (features[:, 0] - features[:, 1] + rng.normal(size=3000) > 0).astype(int)
    features[:6, :2] *= 1e7
    features[:, 3] = features[:, 0]
    rows = zip(features.tolist(), labels.tolist(), strict=True)
    examples = create_small_df(spark, rows, "features array<double>, label int")
    assert_optimal(features, labels, np.array(fit_logistic(examples, 4)))


def test_logistic_fit_converges_in_few_passes_with_outliers_in_many_features(spark):
    rng = np.random.default_rng(5)
    features = rng.normal(size=(3000, 12))
    labels = (features[:, :6].sum(axis=1) + rng.normal(size=3000) > 0).astype(int)
    features[:20] *= 10 ** rng.uniform(7, 10, size=(20, 12))
    rows = zip(features.tolist(), labels.tolist(), strict=True)
    examples = create_small_df(spark, rows, "features array<double>, label int")
    assert_optimal(
        features, labels, np.array(fit_logistic(examples, 12, max_passes=10))
    )
    with pytest.raises(ConvergenceError):
        fit_logistic(examples, 12, max_passes=2)


def test_family_classifier_supports_more_than_100_classes(spark):
    roles = ColumnRoles(row_id="id", target="label", annotations=("kind",))
    flows = spark.range(1010).selectExpr(
        "id", "id AS x", "string(id DIV 10) AS kind", "1 AS label"
    )
    train = flows.filter("id % 10 != 5")
    holdout = flows.filter("id % 10 = 5")
    predictions = predict_families(train, holdout, roles, "kind")
    errors = [
        abs(int(row.family) - int(row.predicted_family))
        for row in predictions.collect()
    ]
    assert len(errors) == 101 and max(errors) < 8
    with pytest.raises(ValueError, match="at most 100 classes"):
        predict_families(train, holdout, roles, "kind", max_families=100)


def test_permutation_importance_ranks_leaky_feature_first(spark):
    roles = ColumnRoles(row_id="id", target="label", categorical=("host",))
    splits = spark.range(3000).selectExpr(
        "id",
        "IF(id % 5 < 2, 'val', 'train') AS split",
        "pmod(hash(id), 2) AS label",
        "IF(id % 11 = 0, NULL, hash(id, 1)) AS noise",
        "IF((label = 1) = (id % 20 > 0), 'attacker', 'office') AS host",
        "7 AS constant",
    )
    transformer = FeatureEncoder("preprocess_tree", roles).fit(
        splits.filter("split = 'train'")
    )
    rows = compute_permutation_importance(splits, transformer, roles).collect()
    ranking = {row.column_name: row for row in rows}
    assert ranking["host"].position == 1 and ranking["host"].pr_auc_drop > 0.3
    assert abs(ranking["noise"].pr_auc_drop) < 0.05
    assert ranking["constant"].pr_auc_drop == pytest.approx(0)


def test_permutation_importance_ranks_all_forest_input_features(spark, awkward_dir):
    ranking = collect_sorted_rows(
        training.rank_feature_reliance(spark, awkward_dir), "position", "column_name"
    )
    predictors = set(
        STORED_FLOWS.predictors(
            read_train_split(spark, awkward_dir), include_leaks=False
        )
    )
    assert {name for _, name in ranking} == predictors - {"sjit"}
    assert [position for position, _ in ranking] == list(range(1, 39))
