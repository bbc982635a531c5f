"""Compare model runs against the baseline and against matching runs that use the leak columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import explode_rows
from flowsieve.operators.baselines import METRICS, ClassPrior
from flowsieve.operators.evaluation import join_ground_truth, build_scorecard
from flowsieve.operators.joins import balanced_join
from flowsieve.sources.scratch import checkpoint

# PR-AUC accumulates floating-point error, so differences smaller than this count as a tie.
_AREA_TOLERANCE = 1e-13


def compare_to_baseline(scorecard: DataFrame, prior: ClassPrior) -> DataFrame:
    """Add majority-class baseline metrics and flag rows where both F1 and PR-AUC beat them."""
    baseline = prior.majority_outcome(F.col("n_rows"), F.col("attacks"))
    metrics = {f"baseline_{name}": getattr(baseline, name) for name in METRICS}
    beats_baseline = F.expr(
        f"f1 > baseline_f1 AND pr_auc > baseline_pr_auc + {_AREA_TOLERANCE}"
    )
    return scorecard.withColumns(metrics).withColumn("beats_baseline", beats_baseline)


def compare_runs_to_baseline(
    outputs: DataFrame, truth: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return a scorecard per known run and split, with baseline metrics for the same flows."""
    scorecard = build_scorecard(
        join_ground_truth(outputs, truth, "prediction", "score"), ["run_id", "split"]
    )
    return compare_to_baseline(scorecard, ClassPrior.fit(truth, "label")).join(
        runs, "run_id"
    )


def compute_leak_ablation_gap(
    outputs: DataFrame, truth: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compare F1 and PR-AUC of runs that differ only in the leak columns, on flows both scored."""
    scored = checkpoint(join_ground_truth(outputs, truth, "prediction", "score"))
    leaky_outputs = scored.selectExpr(
        "flow_id",
        "run_id AS ttl_run_id",
        "prediction AS ttl_prediction",
        "score AS ttl_score",
    )
    ablated_outputs = balanced_join(
        scored, _pair_ablation_runs(runs), "run_id", ["flow_id"]
    )

    pair_keys = ["run_id", "ttl_run_id", "split"]
    unpivoted = ablated_outputs.join(leaky_outputs, ["flow_id", "ttl_run_id"]).select(
        *pair_keys,
        "label",
        F.expr("prediction != ttl_prediction AS differs"),
        explode_rows(
            {
                "side": side,
                "prediction": F.col(f"{side}prediction"),
                "score": F.col(f"{side}score"),
            }
            for side in ("", "ttl_")
        ),
    )

    def pivot_metric(side: str, metric: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(metric))).alias(side + metric)

    return (
        build_scorecard(unpivoted, [*pair_keys, "side"], changed=F.col("differs"))
        .groupBy(*pair_keys)
        .agg(
            pivot_metric("", "n_rows"),
            pivot_metric("", "changed"),
            *(
                pivot_metric(side, metric)
                for metric in ("f1", "pr_auc")
                for side in ("", "ttl_")
            ),
        )
    )


def _pair_ablation_runs(runs: DataFrame) -> DataFrame:
    """Pair runs with and without the leak columns that share the same model and setting."""
    runs = runs.withColumn("recipe", F.struct("model", "setting"))
    ablated_runs = runs.filter(~F.col("ttl_included")).select("recipe", "run_id")
    leaky_runs = runs.filter("ttl_included").select(
        "recipe", F.col("run_id").alias("ttl_run_id")
    )
    return ablated_runs.join(leaky_runs, "recipe").drop("recipe")
