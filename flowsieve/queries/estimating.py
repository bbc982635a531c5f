"""Approximate queries with stated error bounds, for exploring very large tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.features.numeric import fit_numeric, stats_table
from flowsieve.operators import estimates
from flowsieve.operators.holdout_screen import HoldoutBloomFilter
from flowsieve.operators.splitting import stable_split
from flowsieve.queries.inputs import (
    read_cleaned_flows,
    read_cleaned_train_test,
    read_scored_flows,
    read_train_split,
)
from flowsieve.roles import RAW_FLOWS, STORED_FLOWS
from flowsieve.sources.scratch import scratch_path
from flowsieve.sources.tables import read_table


def approx_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the train split's medians and quartiles with a relative rank error of 0.001."""
    train = read_train_split(spark, data_dir)
    stats = fit_numeric(train, STORED_FLOWS.numbers(train), rank_error=0.001)
    return stats_table(spark, stats).drop("missing")


def approx_duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct records and feature patterns before deduplication."""
    return estimates.estimate_distinct(
        *read_cleaned_train_test(spark, data_dir), RAW_FLOWS
    )


def approx_overlap_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the holdout, then reload it to flag possible overlap in train."""
    train, holdout = read_cleaned_train_test(spark, data_dir)
    filter_dir = scratch_path(spark, "holdout-screen")
    HoldoutBloomFilter.build(holdout, RAW_FLOWS).save(filter_dir)
    return HoldoutBloomFilter.load(spark, filter_dir).screen(train, RAW_FLOWS)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's frequent values per class to spot possible target leakage."""
    train = read_cleaned_flows(spark, data_dir)
    return estimates.estimate_frequent_values(train, RAW_FLOWS.numbers(train), "label")


def approx_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate PR-AUC per run and split to within 0.005, without sorting the scores."""
    scored = read_scored_flows(spark, data_dir, "score")
    return estimates.estimate_average_precision(scored, ["run_id", "split"])


def approx_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign about 20% of the rows to val, keeping assignments stable as the table grows."""
    labels = read_table(spark, data_dir, "flows_train").select("id", "label")
    return stable_split(labels, F.col("id"))
