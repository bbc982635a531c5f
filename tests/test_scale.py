"""Test query plan properties that only matter at cluster scale, using small tables."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from flowsieve import STORED_FLOWS
from flowsieve.operators.running import add_running_totals
from flowsieve.plans.featurize import fit_artifacts
from flowsieve.plans.profile import profile
from flowsieve.queries import (
    encoding,
    encoding_sql,
    files,
    files_sql,
    leakage,
    preparation,
    preparation_sql,
    profiling,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from flowsieve.session import repartition_if_small
from flowsieve.sources.scratch import scratch_path, get_scratch_dir
from flowsieve.sources.tables import read_table
from tests.support import assert_tables_equal, get_physical_plan, run_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (files.ingest_raw_files, files_sql.INGEST_RAW_FILES),
        (files.file_fingerprints, files_sql.FILE_FINGERPRINTS),
        (preparation.remove_holdout_overlap, preparation_sql.REMOVE_HOLDOUT_OVERLAP),
        (preparation.row_fates, preparation_sql.ROW_FATES),
        (preparation.merge_new_flows, preparation_sql.MERGE_NEW_FLOWS),
        (encoding.apply_tree_artifact, encoding_sql.APPLY_TREE_ARTIFACT),
        (scoring.leak_ablation_gap, scoring_sql.LEAK_ABLATION_GAP),
        (scoring.tune_threshold_on_val, scoring_sql.TUNE_THRESHOLD_ON_VAL),
        (streams.stream_file_ingest, streams_sql.STREAM_FILE_INGEST),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_without_broadcast_joins(
    spark, awkward_dir, no_broadcasts, query, statement
):
    assert_tables_equal(query(spark, awkward_dir), run_sql(awkward_dir, statement))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (preparation.clean_flows, 0),
        (encoding.one_hot_encode, 0),
        (scoring.baseline_predictions, 0),
        (preparation.dedup_keep_first, 1),
        (leakage.memorized_test_score, 1),
        (leakage.most_repeated_patterns, 1),
    ],
)
def test_plan_has_expected_shuffle_count(spark, awkward_dir, query, shuffles):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(preparation.dedup_keep_first(spark, awkward_dir))
    assert re.search(r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_min", plan)


def test_top_values_use_partial_window_group_limit(spark, awkward_dir):
    plan = get_physical_plan(leakage.top_values_by_class(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (profiling.class_balance, "label:int"),
        (leakage.threshold_sweep, "sttl:bigint,label:int"),
    ],
)
def test_reports_prune_unused_columns(spark, awkward_dir, query, columns):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {columns}


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_path(spark, "trial").startswith(f"{checkpoint_dir}/trial-")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_creates_checkpoint_dir_when_unset():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    scratch_dir = get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        checkpoint_dirs == [scratch_dir]
        and Path(scratch_dir.removeprefix("file://")).is_dir()
    )


def test_running_totals_do_not_shuffle_materialized_blocks(spark):
    totals = add_running_totals(
        spark.range(900).withColumn("n", F.lit(1)), [], [F.asc("id")], ["n"]
    )
    assert not re.search(r"\bExchange", get_physical_plan(totals))


@pytest.mark.parametrize(
    ("job", "table", "scans"),
    [
        (lambda df, test, out_dir: profile(df, test, out_dir), "flows_train", 3),
        (
            lambda df, _, out_dir: fit_artifacts(df, out_dir, STORED_FLOWS),
            "flow_splits",
            4,
        ),
    ],
    ids=["profile", "fit"],
)
def test_jobs_stay_within_input_scan_limit(
    spark, sample_dir, tmp_path, job, table, scans
):
    df = read_table(spark, sample_dir, table)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    test = read_table(spark, sample_dir, "flows_test")
    job(df.mapInArrow(count_rows, df.schema), test, str(tmp_path))
    assert 0 < rows_read.value <= scans * df.count()


def test_oversized_holdout_files_skip_broadcast_size_check(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("flowsieve.operators.twins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("flowsieve.operators.twins.fits_broadcast", None)
    expected = run_sql(awkward_dir, preparation_sql.REMOVE_HOLDOUT_OVERLAP)
    assert_tables_equal(
        preparation.remove_holdout_overlap(spark, awkward_dir), expected
    )


def test_repartition_if_small_is_lazy(spark):
    failing_df = spark.range(9).filter("assert_true(id < 0) IS NULL").repartition("id")
    assert "Exchange" in get_physical_plan(repartition_if_small(failing_df, "id"))
