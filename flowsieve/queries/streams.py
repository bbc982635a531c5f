"""Streaming queries. Each runs until it has processed all available data in its source table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.features.one_hot import level_counts
from flowsieve.features.ordinal import LevelCodes
from flowsieve.plans.train import load_detector
from flowsieve.queries.inputs import (
    create_experiment,
    fit_and_reload_transformer,
    read_train_split,
)
from flowsieve.roles import STORED_FLOWS
from flowsieve.schemas import TABLE_SCHEMAS
from flowsieve.sources.scratch import scratch_path
from flowsieve.sources.tables import read_table, table_path
from flowsieve.streaming import feed, monitors
from flowsieve.streaming.files import DeliveredFlows
from flowsieve.streaming.jobs import read_stream


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load incoming deliveries, then count the rows in each file's latest valid one."""
    flows = DeliveredFlows(spark, scratch_path(spark, "delivered-flows"))
    expected_files = read_table(spark, data_dir, "expected_files")
    loaded_df = flows.follow(
        _stream(spark, data_dir, "file_deliveries"), expected_files
    ).catch_up()
    counts = loaded_df.groupBy("file_name").agg(
        F.count("*").alias("loaded_rows"),
        F.count_if(F.col("label") == 1).alias("attacks"),
    )
    return flows.files().join(counts, "file_name", "left").fillna(0)


def stream_prepare_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally deduplicate the feed's labelled records and remove overlap with the holdout set."""
    holdout = read_table(spark, data_dir, "flows_test")
    out_dir = scratch_path(spark, "feed-records")
    return feed.prepare_records(_stream(spark, data_dir), holdout, out_dir).catch_up()


def stream_tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming flows and encode them with the saved primary tree transformer."""
    transformer = fit_and_reload_transformer(spark, data_dir, "preprocess_tree")
    out_dir = scratch_path(spark, "feed-features")
    return feed.encode_flows(_stream(spark, data_dir), transformer, out_dir).catch_up()


def stream_detect_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming flows with a saved detector fitted on the train split."""
    model_dir = scratch_path(spark, "detector")
    out_dir = scratch_path(spark, "feed-scores")
    create_experiment(spark, data_dir).train("logistic", model_dir)
    detector = load_detector(spark, model_dir)
    return feed.detect_attacks(_stream(spark, data_dir), detector, out_dir).catch_up()


def stream_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's hourly class balance and counts of unlabelled and late-arriving flows."""
    out_dir = scratch_path(spark, "hourly-balance")
    return monitors.hourly_class_balance(_stream(spark, data_dir), out_dir).catch_up()


def stream_unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categorical levels in the feed that are unknown to encoders fitted on the train split."""
    known_levels = LevelCodes.fit(
        level_counts(read_train_split(spark, data_dir), STORED_FLOWS.categorical)
    )
    out_dir = scratch_path(spark, "unseen-levels")
    return monitors.unseen_levels(
        _stream(spark, data_dir), known_levels, out_dir
    ).catch_up()


def stream_leak_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor target leakage by tracking the daily accuracy of the TTL threshold rule."""
    out_dir = scratch_path(spark, "leak-monitor")
    return monitors.daily_leak_rules(_stream(spark, data_dir), out_dir).catch_up()


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's precision, recall and F1 as its predictions arrive."""
    predictions = _stream(spark, data_dir, "model_scores")
    labels = read_table(spark, data_dir, "eval_labels")
    return monitors.model_metrics(
        predictions, labels, scratch_path(spark, "run-metrics")
    ).catch_up()


def _stream(
    spark: SparkSession, data_dir: str, table_name: str = "flow_feed"
) -> DataFrame:
    return read_stream(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )
