"""Evaluate the baseline classifiers and publish their metrics."""

from pyspark.sql import DataFrame

from flowsieve.defaults import SEED
from flowsieve.operators.baselines import METRICS, STRATEGIES, compute_baseline_metrics
from flowsieve.roles import ColumnRoles
from flowsieve.sources.folders import VersionedFolder, write_json
from flowsieve.sources.tables import create_small_df


def score_baselines(
    splits: DataFrame,
    report_dir: str,
    roles: ColumnRoles,
    seed: int = SEED,
    shared_ids: bool = False,
) -> DataFrame:
    """Write `metrics.json` by strategy and split, and return the same rows with their counts."""
    spark = splits.sparkSession
    metrics = compute_baseline_metrics(splits, roles, seed, shared_ids)
    rows = sorted(metrics.collect())
    report = {strategy: {} for strategy in STRATEGIES}
    for row in rows:
        report[row.strategy][row.split] = {name: row[name] for name in METRICS}
    with VersionedFolder(spark, report_dir).publish() as path:
        write_json(spark, f"{path}/metrics.json", report)
    return create_small_df(spark, rows, metrics.schema)
