import math
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowsieve import ColumnRoles
from flowsieve.operators.duplicates import deduplicate, duplicate_profile
from flowsieve.operators.overlap import count_record_overlap
from flowsieve.operators.splitting import (
    stable_split,
    stratified_split,
    compute_train_quotas,
)
from flowsieve.operators.twins import (
    deduplicate_and_mark_overlap,
    remove_overlapping_rows,
    drop_marked_overlap,
)
from flowsieve.plans.merge import TrainingStore
from flowsieve.plans.prepare import prepare
from flowsieve.queries import preparation, preparation_sql
from flowsieve.queries.inputs import read_raw_train_test
from flowsieve.sources import folders
from flowsieve.sources.split_store import SplitStore
from flowsieve.sources.tables import read_table, create_small_df
from tests.support import (
    assert_tables_equal,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

TOY_ROLES = ColumnRoles(row_id="id", target="label", categorical=("x",))


def test_counts_and_removes_duplicates_and_train_test_overlap(spark):
    schema = "id int, x string, label int"
    rows = [
        (1, "a", 0),
        (2, "a", 0),
        (3, "a", 1),
        (4, None, 0),
        (5, None, 0),
        (6, "b", 1),
    ]
    train = create_small_df(spark, rows, schema)
    test = create_small_df(spark, [(1, "a", 0), (2, "a", 0), (3, None, 1)], schema)
    assert duplicate_profile(train, TOY_ROLES).first().surplus == 2
    assert collect_sorted_rows(deduplicate(train, TOY_ROLES), "id", "copies") == [
        (1, 2),
        (3, 1),
        (4, 2),
        (6, 1),
    ]
    assert count_record_overlap(train, test, TOY_ROLES).first().train_rows == 2
    assert collect_sorted_rows(
        drop_marked_overlap(deduplicate_and_mark_overlap(train, test, TOY_ROLES)), "id"
    ) == [(6,)]


def test_overlap_is_detected_across_numeric_types_and_column_orders(spark):
    train = create_small_df(
        spark, [(1, 5, 7, 0), (2, 7, 5, 0)], "id int, a bigint, b int, label int"
    )
    holdout = create_small_df(
        spark, [(1, 7.0, 5.0, 1)], "id int, b double, a double, label int"
    )
    assert collect_sorted_rows(
        remove_overlapping_rows(train, holdout, TOY_ROLES), "id"
    ) == [(2,)]


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 7, 1: 4}, {0: 5, 1: 3}),
        ({0: 2, 1: 2}, {0: 2, 1: 1}),
        ({1: 1}, {1: 0}),
        ({0: 51_493, 1: 54_525}, {0: 41_194, 1: 43_620}),
    ],
)
def test_train_quotas_match_expected_values(sizes, quotas):
    assert compute_train_quotas(sizes) == quotas


@given(st.lists(st.integers(1, 10**13), min_size=1, max_size=9), st.integers(1, 99))
def test_train_quotas_sum_to_train_size_and_are_proportional(sizes, val_percent):
    quotas = compute_train_quotas(dict(enumerate(sizes)), val_percent / 100)
    n_train = sum(sizes) * (100 - val_percent) // 100
    assert sum(quotas.values()) == n_train
    assert all(
        abs(quotas[k] * sum(sizes) - n_train * n) < sum(sizes)
        for k, n in enumerate(sizes)
    )


def test_stratified_split_is_exact_random_and_reproducible(spark):
    df = spark.range(20_001).selectExpr("id", "CAST(id % 3 = 0 AS int) AS label")
    split_df = stratified_split(df, "label", df.id)
    assignments = collect_sorted_rows(split_df)
    assert Counter(row[1:] for row in assignments) == {
        (0, "train"): 10_667,
        (1, "train"): 5_333,
        (0, "val"): 2_667,
        (1, "val"): 1_334,
    }
    decile_counts = Counter(
        row_id // 2001 for row_id, _, split in assignments if split == "val"
    )
    assert all(
        abs(n - 400) < 5 * math.sqrt(2000 * 0.16) for n in decile_counts.values()
    )
    assert (
        collect_sorted_rows(stratified_split(df.repartition(7), "label", df.id))
        == assignments
    )
    assert (
        collect_sorted_rows(stratified_split(df, "label", df.id, seed=1)) != assignments
    )
    assert "Exchange" not in get_physical_plan(split_df)


def test_stratified_split_is_exact_with_increased_max_classes(spark):
    df = spark.range(7_500).selectExpr("id", "concat('class ', id DIV 5) AS label")
    with pytest.raises(ValueError, match="at most 100 classes"):
        stratified_split(df, "label", df.id)
    split_df = stratified_split(df, "label", df.id, max_classes=1_500)
    sizes = Counter(
        collect_sorted_rows(
            split_df.groupBy("label", "split").count(), "split", "count"
        )
    )
    assert sizes == {("train", 4): 1_500, ("val", 1): 1_500}


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_splitting_raw_flows_preserves_all_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assignments = collect_sorted_rows(preparation.stratified_split(spark, data_dir))
    raw_rows = collect_sorted_rows(
        read_table(spark, data_dir, "flows_train"), "id", "label"
    )
    assert [row[:2] for row in assignments] == raw_rows
    assert sum(row[2] == "train" for row in assignments) == len(raw_rows) * 4 // 5


def test_stable_split_preserves_assignments_when_table_grows(spark):
    small, large = (
        collect_sorted_rows(stable_split(spark.range(n), F.col("id")))
        for n in (1_000, 10_000)
    )
    assert large[:1_000] == small
    assert abs(sum(split == "val" for _, split in large) - 2_000) < 200


@pytest.fixture(scope="module")
def prepared(spark, awkward_dir, tmp_path_factory):
    return prepare(
        *read_raw_train_test(spark, awkward_dir), str(tmp_path_factory.mktemp("splits"))
    )


def test_prepare_outputs_retained_train_rows_and_all_test_rows(prepared, awkward_dir):
    expected_sql = f"""
        SELECT * EXCLUDE (attack_cat) FROM ({preparation_sql.CLEAN_FLOWS})
        WHERE src = 'test'
            OR id IN (SELECT id FROM ({preparation_sql.ROW_FATES}) WHERE fate = 'kept')
    """
    assert_tables_equal(
        prepared.read().drop("split"), run_sql(awkward_dir, expected_sql)
    )
    assert prepared.read().filter("(src = 'test') != (split = 'test')").isEmpty()


def test_manifest_counts_reconcile_and_match_stored_rows(prepared):
    manifest = prepared.manifest()
    n_removed = manifest["duplicates_removed"] + manifest["overlap_removed"]
    assert n_removed + manifest["rows_left"] == manifest["raw_train_rows"] == 240
    assert manifest["is_ftp_login_max_before_clamp"] == 4
    for split, class_balance in manifest["splits"].items():
        labels = [
            label for (label,) in collect_sorted_rows(prepared.read(split), "label")
        ]
        assert class_balance["n_rows"] == manifest[f"{split}_rows"] == len(labels)
        assert class_balance["attack_share"] == pytest.approx(
            sum(labels) / len(labels), abs=5e-5
        )


def test_prepare_cleans_up_staged_records(spark, prepared):
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("records-*"))


def test_reading_one_split_prunes_partitions_and_columns(prepared):
    plan = get_physical_plan(prepared.read("val").select("label"))
    assert "= val)], PushedFilters" in plan and "ReadSchema: struct<label:int>" in plan


def test_prepare_is_independent_of_input_order(spark, prepared, awkward_dir):
    before = collect_sorted_rows(prepared.read())
    train, test = read_raw_train_test(spark, awkward_dir)
    assert (
        collect_sorted_rows(prepare(train.repartition(5), test, prepared.root).read())
        == before
    )


def test_failed_write_preserves_previous_splits(spark, tmp_path):
    store = SplitStore(spark, str(tmp_path))
    df = spark.range(9).withColumn("split", F.lit("train"))
    store.write(df)
    with pytest.raises(PySparkException):
        store.write(df.withColumn("id", F.expr("IF(id = 8, raise_error('lost'), -id)")))
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(df)


def test_prepare_supports_other_schemas_via_column_roles(spark, tmp_path):
    texts = ["a", "a", "a", "A", None, None, "b", "c"]
    languages = ["EN ", "en", "en", "en", None, None, "de", "de"]
    toxic = [0, 0, 1, 0, 1, 1, None]
    documents = pa.table({"doc_id": range(8), "text": texts, "lang": languages})
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": range(7), "toxic": toxic}), tmp_path / "labels.parquet"
    )
    rows = collect_sorted_rows(preparation.prepare_other_table(spark, str(tmp_path)))
    expected = [(0, "en", 0, 2), (2, "en", 1, 1), (3, "en", 0, 1), (4, None, 1, 2)]
    assert [r[:4] for r in rows] == expected
    assert Counter((r[2], r[4]) for r in rows) == {
        (0, "train"): 2,
        (1, "train"): 1,
        (1, "val"): 1,
    }


def test_incremental_merge_is_idempotent_and_recovers_from_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    train, holdout = read_raw_train_test(spark, awkward_dir)
    feed = read_table(spark, awkward_dir, "flow_feed")
    store = TrainingStore(spark, str(tmp_path))
    store.create(train, holdout)
    store.merge(feed.filter("id >= 50"), holdout)
    store.compact()

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(folders, "write_json", None)
        store.merge(feed, holdout)
    store.create(train, holdout)
    store.merge(feed.filter("id >= 20"), holdout)
    store.merge(feed, holdout)
    store.merge(feed, holdout)

    expected = run_sql(awkward_dir, preparation_sql.MERGE_NEW_FLOWS)
    assert_tables_equal(store.records().select(expected.column_names), expected)
