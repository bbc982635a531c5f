import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowsieve import RAW_FLOWS, ColumnRoles
from flowsieve.operators.baselines import METRICS, ClassPrior, predict_baselines
from flowsieve.operators.comparison import compare_to_baseline
from flowsieve.operators.evaluation import (
    compute_average_precision,
    compute_confusion_metrics,
    build_scorecard,
)
from flowsieve.operators.splitting import stratified_split
from flowsieve.plans.baseline import score_baselines
from flowsieve.queries import scoring
from flowsieve.sources.tables import create_small_df
from tests.support import (
    read_published_json,
    collect_sorted_rows,
    reference_average_precision,
)


def test_average_precision_is_stepwise_not_interpolated(spark):
    rows = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]
    scored_df = create_small_df(spark, rows, "label int, score double")
    assert compute_average_precision(scored_df, []).first().pr_auc == pytest.approx(
        5 / 6
    )


def test_undefined_metrics_are_zero(spark):
    scored_df = create_small_df(
        spark, [(0, 0), (1, 0), (1, 0)], "label int, prediction int"
    )
    row = compute_confusion_metrics(scored_df, []).first()
    assert (row.accuracy, row.precision, row.recall, row.f1) == (1 / 3, 0, 0, 0)


def test_uninformative_scores_do_not_beat_baseline(spark):
    scored_df = spark.range(490).selectExpr(
        "CAST(id % 7 < 3 AS int) AS label",
        "label AS prediction",
        "(id div 7) / 70 AS score",
    )
    row = compare_to_baseline(
        build_scorecard(scored_df, []), ClassPrior(normal=4, attacks=3)
    ).first()
    assert (row.f1, row.baseline_f1, row.beats_baseline) == (1, 0, False)


def test_majority_class_tie_resolves_to_normal():
    assert [
        ClassPrior(1, 1).majority,
        ClassPrior(1, 2).majority,
        ClassPrior(0, 0).attack_share,
    ] == [0, 1, 0]


def test_majority_baseline_metrics_for_known_class_counts(spark, tmp_path):
    """The test split has 37,000 normal and 45,332 attack rows, all predicted to be attacks."""
    splits_df = spark.range(-3, 82_332).selectExpr(
        "id", "IF(id < 0, 'train', 'test') AS split", "CAST(id < 45332 AS int) AS label"
    )
    score_baselines(splits_df, str(tmp_path), RAW_FLOWS)
    metrics = read_published_json(spark, tmp_path, "metrics.json")["majority"]["test"]
    assert [metrics[name] for name in METRICS] == [0.5506, 0.5506, 1.0, 0.7102, 0.5506]


def test_stratified_predictions_are_deterministic_and_independent_of_split_and_label(
    spark,
):
    df = spark.range(20_000).selectExpr("id", "CAST(id % 10 < 3 AS int) AS label")
    splits_df = stratified_split(df, "label", F.col("id"))
    predictions = collect_sorted_rows(predict_baselines(splits_df, RAW_FLOWS))
    assert (
        collect_sorted_rows(predict_baselines(splits_df.repartition(5), RAW_FLOWS))
        == predictions
    )
    class_counts = Counter(row[2] for row in predictions)
    predicted_positives = Counter(row[2] for row in predictions if row[4])
    assert all(
        abs(predicted_positives[label] - 0.3 * n) < 5 * math.sqrt(n * 0.21)
        for label, n in class_counts.items()
    )


def test_baseline_report_aggregates_baseline_predictions(spark, awkward_dir):
    prediction_rows = scoring.baseline_predictions(spark, awkward_dir).collect()
    report = scoring.baseline_report(spark, awkward_dir).collect()
    assert {row.split for row in report} == {"val", "test"}
    for row in report:
        split_rows = [record for record in prediction_rows if record.split == row.split]
        labels = [record.label for record in split_rows]
        assert (row.n_rows, row.attacks) == (len(labels), sum(labels))
        for strategy in ("majority", "stratified"):
            predictions = [record[f"{strategy}_prediction"] for record in split_rows]
            confusion_matrix = Counter(zip(labels, predictions, strict=True))
            expected = [
                (confusion_matrix[1, 1] + confusion_matrix[0, 0]) / len(labels),
                confusion_matrix[1, 1] / sum(predictions),
                confusion_matrix[1, 1] / sum(labels),
                2 * confusion_matrix[1, 1] / (sum(predictions) + sum(labels)),
                reference_average_precision(labels, predictions),
            ]
            assert [row[f"{strategy}_{metric}"] for metric in METRICS] == pytest.approx(
                expected, abs=5.1e-5
            )
        assert (row.stratified_tp, row.stratified_fp) == (
            confusion_matrix[1, 1],
            confusion_matrix[0, 1],
        )


def test_rows_with_duplicate_ids_get_independent_predictions(spark):
    roles = ColumnRoles(row_id="row", target="label")
    splits_df = spark.range(20_000).selectExpr(
        "id % 5 AS row",
        "IF(id < 10000, 'train', 'test') AS split",
        "int(id % 2) AS label",
    )
    predictions_df = predict_baselines(splits_df, roles, shared_ids=True)
    counts_per_id = (
        predictions_df.groupBy("row")
        .agg(F.count("*"), F.sum("stratified_prediction"))
        .collect()
    )
    five_sigma = 5 * (2000 / 4) ** 0.5
    assert [n_rows for _, n_rows, _ in counts_per_id] == [2000] * 5
    assert all(
        abs(predicted_positives - 1000) < five_sigma
        for _, _, predicted_positives in counts_per_id
    )
