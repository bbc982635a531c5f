"""Check that model runs scored the same flows, so that their metrics are comparable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.defaults import SPLITS
from flowsieve.functions.columns import explode_rows, alias_columns
from flowsieve.functions.values import is_present
from flowsieve.operators.splitting import get_evaluation_rows
from flowsieve.sources.scratch import checkpoint

UNKNOWN_SPLIT = "unknown"


def compute_run_coverage(
    outputs: DataFrame, truth: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count scored and unscored flows per split for every run in `runs` or `outputs`.

    Flows missing from `truth` are reported under `UNKNOWN_SPLIT`. A run is `ok` on a split if it
    has a valid output for every val or test flow in that split and no outputs for other flows.
    """
    attack_count = F.count_if(F.col("label") == 1)
    split_counts = (
        get_evaluation_rows(truth)
        .groupBy("split")
        .agg(F.count("*"), attack_count)
        .collect()
    )
    expected = dict.fromkeys([*SPLITS, UNKNOWN_SPLIT], (0, 0)) | {
        row[0]: row[1:] for row in split_counts
    }

    is_valid = F.col("prediction").isNotNull() & is_present(F.col("score"))
    actual = checkpoint(
        outputs.groupBy("run_id", "flow_id")
        .agg(*alias_columns(retries=F.count("*") - 1, usable=F.bool_and(is_valid)))
        .join(truth, "flow_id", "left")
        .groupBy("run_id", F.coalesce("split", F.lit(UNKNOWN_SPLIT)).alias("split"))
        .agg(
            *alias_columns(
                scored=F.count("*"),
                retries=F.sum("retries"),
                unusable=F.count_if(~F.col("usable")),
                attacks=attack_count,
            )
        )
    )
    splits = explode_rows(
        {"split": split, "due": n, "due_attacks": a}
        for split, (n, a) in expected.items()
    )
    return (
        runs.selectExpr("run_id", "true AS listed")
        .union(actual.selectExpr("run_id", "false"))
        .groupBy("run_id")
        .agg(F.bool_or("listed").alias("listed"))
        .select("*", splits)
        .join(actual, ["run_id", "split"], "left")
        .fillna(0, ["scored", "retries", "unusable", "attacks"])
        .selectExpr(
            "run_id",
            "split",
            "listed",
            "CAST(due AS bigint) AS expected",
            "scored",
            "retries",
            "unusable",
            "greatest(due - scored, 0) AS unscored",
            "greatest(due_attacks - attacks, 0) AS unscored_attacks",
            "scored = due AND unusable = 0 AS ok",
        )
    )
