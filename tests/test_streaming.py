"""Test that streaming jobs match the reference SQL despite out-of-order input, restarts and replays."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from flowsieve.features.one_hot import level_counts
from flowsieve.features.ordinal import LevelCodes
from flowsieve.queries import streams_sql
from flowsieve.queries.inputs import (
    read_cleaned_flows,
    create_experiment,
    fit_and_reload_transformer,
)
from flowsieve.schemas import TABLE_SCHEMAS
from flowsieve.sources import change_log, folders
from flowsieve.sources.change_log import ChangeLog
from flowsieve.sources.tables import read_table, create_small_df
from flowsieve.streaming import feed, monitors
from flowsieve.streaming.files import DeliveredFlows
from flowsieve.streaming.jobs import append_to_table, read_stream
from tests.awkward_tables import START, make_edge_case_tables
from tests.support import (
    assert_tables_equal,
    make_csv_text,
    make_flow,
    collect_sorted_rows,
    run_sql,
    write_rows,
)


@pytest.fixture
def run_roughly(spark, tmp_path):
    """Run a job on two of three input files, delete its last commit, and restart with all three."""

    def run_with_replay(table_name, make_job):
        rows = make_edge_case_tables()[table_name]
        random.Random(5).shuffle(rows)

        def process_shards(*shards):
            for shard in shards:
                write_rows(
                    tmp_path / "in" / f"{shard}.parquet", table_name, rows[shard::3]
                )
            stream = read_stream(
                spark, f"{tmp_path}/in", TABLE_SCHEMAS[table_name], files_per_batch=1
            )
            return make_job(stream, f"{tmp_path}/out").catch_up()

        process_shards(0, 1)
        # Simulate a crash between writing a micro-batch and committing it, so Spark replays it.
        for commit_file in (tmp_path / "out/_progress/commits").glob("*1*"):
            commit_file.unlink()
        return process_shards(2)

    return run_with_replay


@pytest.fixture
def folding(monkeypatch):
    """Lower the compaction fan-in so a few commits exercise as many tiers as thousands would."""
    monkeypatch.setattr(change_log, "FOLDED_AT_ONCE", 2)


@pytest.fixture
def transformer(spark, awkward_dir):
    return fit_and_reload_transformer(spark, awkward_dir, "preprocess_tree")


def test_class_balance(run_roughly, awkward_dir, folding):
    df = run_roughly("flow_feed", monitors.hourly_class_balance)
    assert_tables_equal(df, run_sql(awkward_dir, streams_sql.STREAM_CLASS_BALANCE))


def test_leak_monitor(run_roughly, awkward_dir):
    df = run_roughly("flow_feed", monitors.daily_leak_rules)
    assert_tables_equal(df, run_sql(awkward_dir, streams_sql.STREAM_LEAK_MONITOR))


def test_unseen_levels(run_roughly, awkward_dir, transformer, no_broadcasts):
    codes = transformer.state.codes
    df = run_roughly(
        "flow_feed", lambda flows, out: monitors.unseen_levels(flows, codes, out)
    )
    assert_tables_equal(df, run_sql(awkward_dir, streams_sql.STREAM_UNSEEN_LEVELS))


def test_features_with_vocabulary_too_large_to_broadcast(
    run_roughly, awkward_dir, transformer, no_broadcasts
):
    df = run_roughly(
        "flow_feed", lambda flows, out: feed.encode_flows(flows, transformer, out)
    )
    assert_tables_equal(df, run_sql(awkward_dir, streams_sql.STREAM_TREE_FEATURES))


def test_attack_scores(spark, run_roughly, awkward_dir, tmp_path):
    detector = create_experiment(spark, awkward_dir).train(
        "logistic", f"{tmp_path}/model"
    )
    df = run_roughly(
        "flow_feed", lambda flows, out: feed.detect_attacks(flows, detector, out)
    )
    batch_scores = detector.score(
        read_cleaned_flows(spark, awkward_dir, "flow_feed").dropDuplicates(["id"])
    )
    assert_tables_equal(df, batch_scores.select(*df.columns).toArrow())


def test_prepared_records(spark, run_roughly, awkward_dir):
    holdout = read_table(spark, awkward_dir, "flows_test")
    df = run_roughly(
        "flow_feed", lambda flows, out: feed.prepare_records(flows, holdout, out)
    )
    assert_tables_equal(df, run_sql(awkward_dir, streams_sql.STREAM_PREPARE_RECORDS))


def test_model_metrics(spark, run_roughly, awkward_dir):
    labels = read_table(spark, awkward_dir, "eval_labels")
    df = run_roughly(
        "model_scores", lambda scores, out: monitors.model_metrics(scores, labels, out)
    )
    assert_tables_equal(df, run_sql(awkward_dir, streams_sql.STREAM_MODEL_METRICS))


def test_file_ingestion(spark, run_roughly, awkward_dir, tmp_path):
    store = DeliveredFlows(spark, f"{tmp_path}/out")
    manifest = read_table(spark, awkward_dir, "expected_files")
    df = run_roughly(
        "file_deliveries", lambda deliveries, _: store.follow(deliveries, manifest)
    )
    counts = df.groupBy("file_name", "src", "delivery_id").agg(
        F.count("*").alias("loaded_rows"), F.sum("label").alias("attacks")
    )
    loaded_files_sql = f"FROM ({streams_sql.STREAM_FILE_INGEST}) WHERE loaded_rows > 0"
    assert_tables_equal(counts, run_sql(awkward_dir, loaded_files_sql))
    reasons = {
        reason
        for (reason,) in collect_sorted_rows(store.rejected_deliveries(), "reason")
    }
    assert reasons == {"unexpected", "no content", "header", "row count"}
    rejected_keys = collect_sorted_rows(
        store.rejected_lines(), "delivery_id", "line_no"
    )
    assert len(rejected_keys) == len(set(rejected_keys)) > 0


def test_batch_is_applied_exactly_once_after_write_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    stream = read_stream(
        spark, f"{awkward_dir}/flow_feed.parquet", TABLE_SCHEMAS["flow_feed"]
    )
    job = monitors.hourly_class_balance(stream, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(folders, "write_json", None)
        job.catch_up()
    assert_tables_equal(
        job.catch_up(), run_sql(awkward_dir, streams_sql.STREAM_CLASS_BALANCE)
    )


def test_change_log_upserts_appends_and_compacts(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), {"latest": ["key"]})
    batches = [[("a", 1), (None, 1)], [(None, 2), ("b", 2)], [("b", 3)], [("a", 4)]]
    for batch_id, rows in enumerate(batches):
        df = create_small_df(spark, rows, "key string, value int")
        log.commit(batch_id, latest=df, history=df)
        if batch_id == 1:
            log.compact("latest", "history")
    assert collect_sorted_rows(log.read("latest")) == [(None, 2), ("a", 4), ("b", 3)]
    assert log.read("history").count() == 6


def test_change_log_compacts_segments_and_deletes_only_its_own_commits(
    spark, tmp_path, folding
):
    first_log, second_log = (
        ChangeLog(spark, str(tmp_path), {"rows": ["key"]}) for _ in range(2)
    )
    for batch_id in range(13):
        log = first_log if batch_id < 3 else second_log
        log.commit(
            batch_id,
            rows=create_small_df(
                spark, [(batch_id % 5, batch_id)], "key int, value int"
            ),
        )
        assert (log.n_commits(), len(log.segments())) == (
            batch_id + 1,
            (batch_id + 1).bit_count(),
        )
    assert collect_sorted_rows(second_log.read("rows"), "value") == [
        (8,),
        (9,),
        (10,),
        (11,),
        (12,),
    ]
    remaining_commits = {
        int(path.parts[-3]) for path in tmp_path.glob("commits/*/*/rows")
    }
    assert remaining_commits == {0, 1, 2, 10, 11, 12}


def test_quarantine_ignores_batch_size_and_old_revisions_are_deleted(
    spark, tmp_path, folding
):
    for revision in (1, 2):
        content = make_csv_text([make_flow(revision), make_flow(9, label=7)])
        delivery = dict(
            delivery_id=revision, file_name="a", fetched_at=START, content=content
        )
        write_rows(
            tmp_path / "in" / f"{revision}.parquet", "file_deliveries", [delivery]
        )
    manifest = create_small_df(
        spark, [("a", "train", 2)], TABLE_SCHEMAS["expected_files"]
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))

    for batch_size in (2, 1):
        stream = read_stream(
            spark, f"{tmp_path}/in", TABLE_SCHEMAS["file_deliveries"], batch_size
        )
        store = DeliveredFlows(spark, f"{tmp_path}/{batch_size}")
        store.follow(stream, manifest).start(availableNow=True).awaitTermination()
        assert collect_sorted_rows(
            store.rejected_lines(), "delivery_id", "line_no"
        ) == [(1, 3), (2, 3)]
    assert set(checkpoint_dir.rglob("part-*")) <= files_before
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/1/folded/*/*/flows"), "id"
    ) == [(2,)]
    assert collect_sorted_rows(store.rows(), "id") == [(2,)]


@pytest.mark.parametrize(
    "in_stream", [False, True], ids=["per batch", "within the stream"]
)
def test_skewed_unseen_level_is_distributed_across_partitions(
    spark, tmp_path, no_broadcasts, in_stream
):
    skewed_df = spark.range(3000).selectExpr("id", "'unseen' AS proto")
    skewed_df.write.parquet(f"{tmp_path}/in")
    codes = LevelCodes.fit(
        level_counts(skewed_df.selectExpr("string(id % 9) AS proto"), ["proto"])
    )

    def encode(flows):
        return codes.encode(flows, {"proto": "code"}).withColumn(
            "task", F.spark_partition_id()
        )

    stream = read_stream(spark, f"{tmp_path}/in", skewed_df.schema)
    out_dir = f"{tmp_path}/out"
    args = (encode(stream), out_dir) if in_stream else (stream, out_dir, encode)
    task_counts = collect_sorted_rows(
        append_to_table(*args).catch_up().groupBy("code", "task").count()
    )
    assert {code for code, _, _ in task_counts} == {-1} and sum(
        n for _, _, n in task_counts
    ) == 3000
    assert max(n for _, _, n in task_counts) < 2000
