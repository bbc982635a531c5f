"""Classifier evaluation. A *scored* table has `label` and a 0/1 `prediction`, a `score`, or both."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import column, alias_columns
from flowsieve.functions.metrics import (
    CONFUSION_CELLS,
    METRIC_NAMES,
    ConfusionMatrix,
    safe_divide,
    total,
)
from flowsieve.functions.values import (
    fill_missing_level,
    is_present,
    normalize_category,
)
from flowsieve.operators.joins import balanced_join
from flowsieve.operators.resends import deduplicate_by_key
from flowsieve.operators.running import add_running_totals
from flowsieve.operators.splitting import get_evaluation_rows
from flowsieve.sources.scratch import checkpoint


def select_valid_outputs(outputs: DataFrame, *required_columns: str) -> DataFrame:
    """Drop outputs missing a required value and deduplicate by flow and run. Supports streaming."""
    for name in required_columns:
        outputs = outputs.filter(is_present(F.col(name)))
    return deduplicate_by_key(
        outputs.select("flow_id", "run_id", *required_columns), ["flow_id", "run_id"]
    )


def join_ground_truth(
    outputs: DataFrame, truth: DataFrame, *required_columns: str
) -> DataFrame:
    """Inner join the result of `select_valid_outputs` to `truth` to add the split and label.

    Retries are deduplicated before the join, so each flow matches at most one row per run.
    """
    return select_valid_outputs(outputs, *required_columns).join(truth, "flow_id")


def compute_confusion_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per group. Supports streaming."""
    confusion = ConfusionMatrix.counting(F.col("label"), F.col("prediction"))
    return scored.groupBy(*by).agg(
        *confusion.columns("n_rows", *CONFUSION_CELLS, *METRIC_NAMES)
    )


def count_by_threshold(
    scored: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count each class per group and distinct score.

    Also adds cumulative counts at or above each score and the totals for the group.
    """
    score_counts = scored.groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 1).alias("attacks"),
        F.count_if(F.col("label") == 0).alias("normal"),
        *extra_aggs,
    )
    return add_running_totals(
        score_counts, by, [F.desc("score")], ["attacks", "normal"]
    )


def compute_precision_recall_curve(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision and recall using each distinct score as an inclusive threshold."""
    metrics = _confusion_at_threshold().columns("tp", "fp", "precision", "recall")
    return count_by_threshold(scored, by).select(
        *by, F.col("score").alias("threshold"), *metrics
    )


def compute_average_precision(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the step-wise area under the precision-recall curve; tied scores form one step."""
    return (
        count_by_threshold(scored, by)
        .groupBy(*by)
        .agg(
            total(F.expr("attacks + normal")).alias("n_rows"),
            total("attacks").alias("attacks"),
            average_precision_expr().alias("pr_auc"),
        )
    )


def build_scorecard(
    scored: DataFrame, by: Sequence[str], **conditions: Column
) -> DataFrame:
    """Compute confusion metrics, `pr_auc` and a count for each named condition in one pass."""
    confusion_counts = ConfusionMatrix.counting(
        F.col("label"), F.col("prediction")
    ).columns(*CONFUSION_CELLS)
    condition_counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return (
        count_by_threshold(scored, by, *confusion_counts, *condition_counts)
        .groupBy(*by)
        .agg(
            *ConfusionMatrix(*map(total, CONFUSION_CELLS)).columns(
                "n_rows", "attacks", *CONFUSION_CELLS, *METRIC_NAMES
            ),
            average_precision_expr().alias("pr_auc"),
            *(total(name).alias(name) for name in conditions),
        )
    )


def tune_thresholds(scored: DataFrame, run_column: str = "run_id") -> DataFrame:
    """Select the threshold that maximizes val F1 for each run and report its test metrics.

    Ties are broken by the highest threshold.
    """
    threshold_counts = count_by_threshold(
        get_evaluation_rows(scored), [run_column, "split"]
    )
    best = F.max(
        F.struct(
            _confusion_at_threshold().f1.alias("val_f1"),
            F.col("score").alias("threshold"),
        )
    )
    thresholds = checkpoint(
        threshold_counts.filter("split = 'val'")
        .groupBy(run_column)
        .agg(best.alias("best"))
        .select(run_column, "best.threshold", "best.val_f1")
    )
    is_flagged = F.col("score") >= F.col("threshold")
    confusion = ConfusionMatrix(
        tp=total("attacks", is_flagged),
        fp=total("normal", is_flagged),
        fn=total("attacks", ~is_flagged),
        tn=total("normal", ~is_flagged),
    )
    metrics = alias_columns(
        test_rows=confusion.n_rows,
        test_precision=confusion.precision,
        test_recall=confusion.recall,
        test_f1=confusion.f1,
    )
    test_counts = balanced_join(
        threshold_counts.filter("split = 'test'"), thresholds, run_column, ["score"]
    )
    return thresholds.join(
        test_counts.groupBy(run_column).agg(*metrics), run_column, "left"
    ).fillna(0, "test_rows")


def compute_detection_by_family(
    scored: DataFrame, by: Sequence[str], annotation: str
) -> DataFrame:
    """Compute the fraction of flows flagged per family.

    This is the recall for attack families and the false positive rate for normal traffic.
    """
    family = fill_missing_level(normalize_category(column(annotation))).alias("family")
    n_rows = F.count("*")
    n_flagged = F.count_if(F.col("prediction") == 1)
    return scored.groupBy(*by, family).agg(
        *alias_columns(
            n_rows=n_rows, flagged=n_flagged, flagged_share=n_flagged / n_rows
        )
    )


def average_precision_expr() -> Column:
    """Return an aggregate that sums recall gain times precision over `count_by_threshold` rows."""
    return F.least(
        F.sum(
            safe_divide("attacks", "all_attacks") * _confusion_at_threshold().precision
        ),
        F.lit(1.0),
    )


def _confusion_at_threshold() -> ConfusionMatrix:
    """Return the confusion matrix for a row of `count_by_threshold`."""
    tp = F.col("running_attacks")
    fp = F.col("running_normal")
    return ConfusionMatrix(tp, fp, F.col("all_attacks") - tp, F.col("all_normal") - fp)
