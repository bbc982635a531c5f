"""Bootstrap confidence intervals for a classifier's metrics, for groups of any size.

A resample draws as many rows as the group has, uniformly and with replacement, without copying any.
Rows are counted by score and outcome, then split into blocks in score order. Draws are allocated
first across the blocks and then, by one task per block, across its scores. This gives exactly the
same distribution as sampling row by row. A group of n rows has about sqrt(n) blocks of sqrt(n)
rows, and all draws are deterministic given the seed, the group and the block.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.defaults import SEED
from flowsieve.functions.columns import digest, as_struct
from flowsieve.functions.metrics import (
    CONFUSION_CELLS,
    METRIC_NAMES,
    ConfusionMatrix,
    total,
)
from flowsieve.operators.evaluation import count_by_threshold, average_precision_expr
from flowsieve.session import register_pickle_by_value
from flowsieve.sources.scratch import checkpoint

register_pickle_by_value(__name__)

RESAMPLES, CONFIDENCE = 1000, 0.95

_IS_ATTACK = np.isin(CONFUSION_CELLS, ["tp", "fn"])
_LEAST_BLOCK_ROWS = 2048
_RESAMPLE_BATCH_SIZE = 100
# Areas are summed in fixed point with this unit, so the result does not depend on block order.
_AREA_UNIT = 2.0**-60


def compute_confidence_intervals(
    scored: DataFrame,
    by: Sequence[str],
    confidence: float = CONFIDENCE,
    resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute `n_rows` per group, plus accuracy, precision, recall, F1 and `pr_auc` with intervals.

    `scored` must have non-null `label`, `prediction` and `score`. Point estimates are exact;
    `<metric>_low` and `<metric>_high` bound the central percentile interval at level `confidence`.
    """
    if not (0 < confidence < 1 and resamples > 0):
        raise ValueError(
            "the confidence must lie between 0 and 1, and resamples be positive"
        )
    count_cols = ConfusionMatrix.counting(F.col("label"), F.col("prediction")).columns(
        *CONFUSION_CELLS
    )
    # The group's hash serves as its key in the tasks, and seeds its own random number stream.
    steps = checkpoint(
        count_by_threshold(scored, by, *count_cols).withColumns(
            {"group": as_struct(by), "stream": digest(by)}
        )
    )
    confusion = ConfusionMatrix(*map(total, CONFUSION_CELLS))
    estimates_df = steps.groupBy("group", "stream").agg(
        *confusion.columns("n_rows", *METRIC_NAMES),
        average_precision_expr().alias("pr_auc"),
    )
    pr_auc = F.least(F.sum("area") * _AREA_UNIT, F.lit(1.0))
    resampled_df = (
        _resample_blocks(steps, resamples, seed)
        .groupBy("stream", "resample")
        .agg(*confusion.columns(*METRIC_NAMES), pr_auc.alias("pr_auc"))
    )
    metrics = [*METRIC_NAMES, "pr_auc"]
    quantiles = {"low": (1 - confidence) / 2, "high": (1 + confidence) / 2}
    bounds_df = resampled_df.groupBy("stream").agg(
        *(
            F.percentile(m, q).alias(f"{m}_{bound}")
            for m in metrics
            for bound, q in quantiles.items()
        )
    )
    metric_cols = (
        metric + suffix for metric in metrics for suffix in ("", "_low", "_high")
    )
    return estimates_df.join(bounds_df, "stream").select(
        "group.*", "n_rows", *metric_cols
    )


def _resample_blocks(steps: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Return each block's confusion counts and partial PR-AUC (`area`) for each `resample`."""
    block_size_expr = (
        f"greatest({_LEAST_BLOCK_ROWS}, ceil(sqrt(all_attacks + all_normal)))"
    )
    block_expr = f"(running_attacks + running_normal - attacks - normal) DIV {block_size_expr} AS block"
    steps = steps.selectExpr("stream", block_expr, "score", *CONFUSION_CELLS)
    batch_starts = F.sequence(
        F.lit(0), F.lit(resamples - 1), F.lit(_RESAMPLE_BATCH_SIZE)
    )

    def allocate_draws(blocks: pa.Table) -> pa.Table:
        return _allocate_draws_to_blocks(blocks, resamples, seed)

    def resample_block(scores: pa.Table, allocations: pa.Table) -> pa.Table:
        return _resample_within_block(scores, allocations, seed)

    allocations = (
        steps.groupBy("stream", "block")
        .agg(*(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS))
        .withColumn("first_resample", F.explode(batch_starts))
        .groupBy("stream", "first_resample")
        .applyInArrow(
            allocate_draws, "stream long, block long, first_resample int, draws binary"
        )
    )
    # These rows are few but expensive to process, so Spark must not coalesce their partitions.
    n_partitions = int(steps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scores, allocations = (
        df.repartition(n_partitions, "stream", "block").groupBy("stream", "block")
        for df in (steps, allocations)
    )
    schema = ", ".join(
        f"{name} long" for name in ("stream", "resample", *CONFUSION_CELLS, "area")
    )
    return scores.cogroup(allocations).applyInArrow(resample_block, schema)


def _allocate_draws_to_blocks(blocks: pa.Table, resamples: int, seed: int) -> pa.Table:
    """Allocate each resample's draws across the blocks.

    Per block and resample, `draws` holds the four confusion counts, the attack and row counts of
    higher-scoring blocks, and the total attack count.
    """
    blocks = blocks.sort_by("block")
    first_resample = blocks["first_resample"][0].as_py()
    counts = np.column_stack([blocks[cell] for cell in CONFUSION_CELLS])
    n_draws = np.full(
        min(resamples - first_resample, _RESAMPLE_BATCH_SIZE), counts.sum()
    )
    rng = _create_rng(seed, blocks["stream"][0].as_py(), 0, first_resample)
    cells = (
        _draw_multinomial(rng, n_draws, counts.ravel())
        .reshape(-1, *counts.shape)
        .swapaxes(0, 1)
    )

    attacks = cells @ _IS_ATTACK
    rows = cells.sum(axis=2)
    prefix_sums = [totals.cumsum(axis=0) - totals for totals in (attacks, rows)]
    draws = np.dstack(
        [cells, *prefix_sums, np.broadcast_to(attacks.sum(axis=0), attacks.shape)]
    )
    keys = blocks.select(["stream", "block", "first_resample"])
    return keys.append_column(
        "draws", pa.array([block_draws.tobytes() for block_draws in draws])
    )


def _resample_within_block(
    scores: pa.Table, allocations: pa.Table, seed: int
) -> pa.Table:
    """Allocate a block's draws across its scores, and sum precision weighted by recall gain."""
    stream, block = (scores[name][0].as_py() for name in ("stream", "block"))
    scores = scores.sort_by([("score", "descending")])
    counts = np.column_stack([scores[cell] for cell in CONFUSION_CELLS])
    # Only scores with attacks add area, so the normal rows above each are sampled as one bin.
    counts = np.add.reduceat(
        counts, np.append(0, np.flatnonzero(counts[:-1] @ _IS_ATTACK) + 1)
    )

    rng = _create_rng(seed, stream, 1, block)
    results = []
    for serialized in allocations.sort_by("first_resample")["draws"].to_pylist():
        draws = (
            np.frombuffer(serialized, np.int64).reshape(-1, len(CONFUSION_CELLS) + 3).T
        )
        cells, (attacks_above, rows_above, n_attacks) = draws[:-3], draws[-3:]
        attacks = _draw_multinomial(rng, _IS_ATTACK @ cells, counts @ _IS_ATTACK)
        rows = attacks + _draw_multinomial(
            rng, ~_IS_ATTACK @ cells, counts @ ~_IS_ATTACK
        )
        true_positives = attacks_above[:, None] + attacks.cumsum(axis=1)
        precision = true_positives / np.maximum(
            rows_above[:, None] + rows.cumsum(axis=1), 1
        )
        area = (attacks * precision).sum(axis=1) / np.maximum(n_attacks, 1)
        results.append(np.stack([*cells, np.rint(area / _AREA_UNIT).astype(np.int64)]))
    results = np.hstack(results)
    keys = {
        "stream": np.full(results.shape[1], stream),
        "resample": np.arange(results.shape[1]),
    }
    return pa.table(keys | dict(zip([*CONFUSION_CELLS, "area"], results)))


def _draw_multinomial(
    rng: np.random.Generator, n_draws: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Draw a multinomial sample for each value in `n_draws`, weighting the bins by `counts`."""
    samples = np.zeros((len(n_draws), len(counts)), dtype=np.int64)
    is_nonempty = counts > 0
    if is_nonempty.any():
        samples[:, is_nonempty] = rng.multinomial(
            n_draws, counts[is_nonempty] / counts.sum()
        )
    return samples


def _create_rng(*keys: int) -> np.random.Generator:
    return np.random.default_rng([key % 2**64 for key in keys])
