"""Calibrate model scores to probabilities using isotonic regression on the validation split."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.defaults import DEPLOYED_ATTACK_RATE
from flowsieve.operators.joins import balanced_join
from flowsieve.operators.running import add_running_totals
from flowsieve.operators.splitting import get_evaluation_rows
from flowsieve.session import register_pickle_by_value
from flowsieve.sources.scratch import checkpoint

register_pickle_by_value(__name__)


def calibrate(
    scored: DataFrame, attack_rate: float = DEPLOYED_ATTACK_RATE
) -> DataFrame:
    """Return the val and test rows with `calibrated` and `deployed` probabilities.

    `scored` has one row per `run_id` and `flow_id`, with `split`, `label` and `score`. Runs without
    both labels in val are dropped. Calibration interpolates linearly between a run's val scores
    and is constant outside their range. `deployed` adjusts the probability from the val base rate
    to `attack_rate`.
    """
    if not 0 < attack_rate < 1:
        raise ValueError("attack_rate must lie between 0 and 1")
    columns = ["run_id", "flow_id", "split", "label", "score"]
    eval_rows = checkpoint(get_evaluation_rows(scored).select(*columns))
    steps = checkpoint(fit_isotonic(eval_rows.filter("split = 'val'")))

    # Assign each score to its step with a running count of step starts, which scales to any
    # number of steps.
    step_starts = steps.filter("step > 0").selectExpr(
        "run_id", "low AS score", "1 AS begun"
    )
    combined = eval_rows.withColumn("begun", F.lit(0)).unionByName(
        step_starts, allowMissingColumns=True
    )
    order = [F.asc("score"), F.asc_nulls_first("flow_id")]
    rows_with_step = (
        add_running_totals(combined, ["run_id"], order, ["begun"])
        .filter("begun = 0")
        .select(*columns, F.concat_ws(":", "run_id", "running_begun").alias("step"))
    )
    steps = steps.withColumn("step", F.concat_ws(":", "run_id", "step")).drop("run_id")

    score = F.col("score")
    level = F.col("level")
    high = F.col("high")
    increment = (F.col("next_level") - level) * (
        (score - high) / (F.col("next_low") - high)
    )
    calibrated = level + F.zeroifnull(F.when(score > high, increment))
    return balanced_join(rows_with_step, steps, "step", ["flow_id"]).select(
        *columns,
        calibrated.alias("calibrated"),
        _adjust_to_base_rate(calibrated, F.col("attack_share"), attack_rate).alias(
            "deployed"
        ),
    )


def fit_isotonic(val_df: DataFrame) -> DataFrame:
    """Fit an isotonic regression for each run with both labels and return its numbered steps.

    Each step maps scores from `low` to `high` to the attack rate `level`. Adjacent violators can be
    pooled in any order, so each task first pools its own score range. Levels are distinct
    fractions, so n rows yield at most about n^(2/3) pools; only those are shuffled to a single task.
    """
    score_counts = val_df.groupBy(
        "run_id", F.col("score").alias("low"), F.col("score").alias("high")
    ).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("label") == 1).alias("attacks")
    )
    pools = score_counts.orderBy("run_id", "low").mapInArrow(
        _pool_adjacent_violators, score_counts.schema
    )
    pools = pools.repartition("run_id").sortWithinPartitions("run_id", "low")

    run_window = Window.partitionBy("run_id")
    score_window = run_window.orderBy("low")
    level = F.col("attacks") / F.col("n_rows")
    return (
        pools.mapInArrow(_pool_adjacent_violators, score_counts.schema)
        .select(
            "run_id",
            (F.row_number().over(score_window) - 1).alias("step"),
            "low",
            "high",
            level.alias("level"),
            F.lead("low").over(score_window).alias("next_low"),
            F.lead(level).over(score_window).alias("next_level"),
            (
                F.sum("attacks").over(run_window) / F.sum("n_rows").over(run_window)
            ).alias("attack_share"),
        )
        .filter("attack_share > 0 AND attack_share < 1")
    )


def _adjust_to_base_rate(
    probability: Column, val_rate: Column, target_rate: float
) -> Column:
    attack = probability * target_rate / val_rate
    normal = (1 - probability) * (1 - target_rate) / (1 - val_rate)
    return attack / (attack + normal)


def _pool_adjacent_violators(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent pools until attack rates strictly increase within each run.

    The input must be sorted by run and score.
    """
    pools, column_names = [], []
    for batch in batches:
        column_names = batch.column_names
        for run_id, low, high, n_rows, attacks in zip(*batch.to_pydict().values()):
            while pools:
                prev_run_id, prev_low, _, prev_rows, prev_attacks = pools[-1]
                if prev_run_id != run_id or prev_attacks * n_rows < attacks * prev_rows:
                    break
                low = prev_low
                n_rows = n_rows + prev_rows
                attacks = attacks + prev_attacks
                pools.pop()
            pools.append((run_id, low, high, n_rows, attacks))
    if pools:
        yield pa.record_batch(list(zip(*pools)), column_names)
