"""Baseline classifiers and evaluation metrics for model runs submitted by other teams."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import (
    baselines,
    bootstrap,
    calibration,
    comparison,
    coverage,
    evaluation,
)
from flowsieve.plans.baseline import score_baselines
from flowsieve.queries.inputs import read_scored_flows, read_stored_splits
from flowsieve.roles import STORED_FLOWS
from flowsieve.sources.scratch import scratch_path
from flowsieve.sources.tables import read_table

_RUN_SPLIT_KEYS = ["run_id", "split"]


def baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the metrics of both baseline classifiers and return them side by side per split."""
    splits = read_stored_splits(spark, data_dir)
    metrics = score_baselines(splits, scratch_path(spark, "baseline"), STORED_FLOWS)
    join_keys = ["split", "n_rows", "attacks"]

    def select_metrics(strategy: str, *metric_names: str) -> DataFrame:
        strategy_df = metrics.filter(metrics.strategy == strategy)
        return strategy_df.selectExpr(
            *join_keys, *(f"{name} AS {strategy}_{name}" for name in metric_names)
        )

    majority_df = select_metrics("majority", *baselines.METRICS)
    return majority_df.join(
        select_metrics("stratified", "tp", "fp", *baselines.METRICS), join_keys
    )


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions of both baseline classifiers for every val and test flow."""
    return baselines.predict_baselines(
        read_stored_splits(spark, data_dir), STORED_FLOWS
    )


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per run and split."""
    return evaluation.compute_confusion_metrics(
        read_scored_flows(spark, data_dir, "prediction"), _RUN_SPLIT_KEYS
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the precision-recall curve per run and split."""
    return evaluation.compute_average_precision(
        read_scored_flows(spark, data_dir, "score"), _RUN_SPLIT_KEYS
    )


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 and PR-AUC with 95% bootstrap confidence intervals per run and split."""
    scored_df = read_scored_flows(spark, data_dir, "prediction", "score")
    metric_columns = (
        metric + suffix
        for metric in ("f1", "pr_auc")
        for suffix in ("", "_low", "_high")
    )
    intervals = bootstrap.compute_confidence_intervals(scored_df, _RUN_SPLIT_KEYS)
    return intervals.select(*_RUN_SPLIT_KEYS, "n_rows", *metric_columns)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve per run and split."""
    return evaluation.compute_precision_recall_curve(
        read_scored_flows(spark, data_dir, "score"), _RUN_SPLIT_KEYS
    )


def models_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run beats the majority baseline on both F1 and PR-AUC, per split."""
    return comparison.compare_runs_to_baseline(
        *_read_model_tables(spark, data_dir)
    ).select(
        *_RUN_SPLIT_KEYS,
        "model",
        "ttl_included",
        "n_rows",
        "f1",
        "pr_auc",
        "baseline_f1",
        "baseline_pr_auc",
        "beats_baseline",
    )


def leak_ablation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the leaky columns inflate each model's metrics."""
    return comparison.compute_leak_ablation_gap(*_read_model_tables(spark, data_dir))


def tune_threshold_on_val(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each run's decision threshold on val, then evaluate it once on test."""
    return evaluation.tune_thresholds(read_scored_flows(spark, data_dir, "score"))


def detection_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's detection rate per attack family and its false positive rate."""
    scored_df = read_scored_flows(spark, data_dir, "prediction")
    return evaluation.compute_detection_by_family(
        scored_df, _RUN_SPLIT_KEYS, "attack_cat"
    )


def calibrate_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each run's scores on val and adjust the probabilities for low attack prevalence."""
    return calibration.calibrate(read_scored_flows(spark, data_dir, "score"))


def audit_run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run scored exactly the shared val and test flows."""
    return coverage.compute_run_coverage(*_read_model_tables(spark, data_dir))


def _read_model_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("model_scores", "eval_labels", "model_runs")
    return [read_table(spark, data_dir, name) for name in table_names]
