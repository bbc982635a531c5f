"""Test that hash keys avoid shuffling wide rows and that collisions never cause false matches."""

import re

import pytest
from pyspark.sql import functions as F

from flowsieve import ColumnRoles
from flowsieve.operators import short_keys
from flowsieve.operators.overlap import reconcile_overlap
from flowsieve.operators.twins import classify_training_rows
from flowsieve.queries import leakage, leakage_sql, preparation, preparation_sql
from flowsieve.sources.tables import create_small_df
from tests.support import (
    assert_tables_equal,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

TOY_ROLES = ColumnRoles(row_id="id", target="label")
SCHEMA = "id int, a double, b double, label int"


@pytest.fixture(params=[short_keys.MOST_CLASHES, 1], ids=["few", "too many"])
def clashing_digests(request, monkeypatch):
    """Force hash collisions by limiting the digest to three possible values."""
    original_digest = short_keys.digest
    monkeypatch.setattr(
        short_keys, "digest", lambda cols: F.pmod(original_digest(cols), F.lit(3))
    )
    monkeypatch.setattr(short_keys, "MOST_CLASHES", request.param)


@pytest.mark.parametrize(
    "query", [preparation.row_fates, leakage.overlap_reconciliation]
)
def test_joins_and_aggregations_exclude_predictor_columns(
    spark, awkward_dir, no_broadcasts, query
):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert "Exchange" in plan and not re.search(r"\b(dur|sbytes)\b", plan)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (preparation.row_fates, preparation_sql.ROW_FATES),
        (leakage.overlap_reconciliation, leakage_sql.OVERLAP_RECONCILIATION),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_hash_collisions_preserve_results(
    spark, awkward_dir, clashing_digests, query, statement
):
    assert_tables_equal(query(spark, awkward_dir), run_sql(awkward_dir, statement))


def test_train_holdout_hash_collision_is_not_overlap(spark, monkeypatch):
    monkeypatch.setattr(short_keys, "digest", lambda _: F.col("a").cast("long"))
    train = create_small_df(spark, [(1, 1.0, 1.0, 0), (2, 2.0, 2.0, 0)], SCHEMA)
    holdout = create_small_df(spark, [(7, 1.0, 9.0, 0), (8, 2.0, 2.0, 0)], SCHEMA)
    assert collect_sorted_rows(classify_training_rows(train, holdout, TOY_ROLES)) == [
        (1, "kept", 1, None),
        (2, "overlap", 2, 8),
    ]


def test_row_classification_handles_nulls_signed_zeros_and_duplicate_ids(spark):
    train_rows = [
        (1, None, 1.0, 0),
        (1, None, 1.0, 0),
        (2, 1.0, None, 0),
        (2, None, None, None),
        (3, None, None, None),
        (4, 0.0, 5.0, 1),
        (5, -0.0, 5.0, 1),
        (None, 0.0, 5.0, 1),
    ]
    holdout_rows = [
        (8, None, 1.0, 1),
        (7, None, 1.0, 0),
        (None, 1.0, None, 0),
        (9, -0.0, 5.0, 0),
    ]
    train = create_small_df(spark, train_rows, SCHEMA)
    holdout = create_small_df(spark, holdout_rows, SCHEMA)
    assert collect_sorted_rows(classify_training_rows(train, holdout, TOY_ROLES)) == [
        (None, "overlap", 4, 9),
        (1, "overlap", 1, 7),
        (1, "overlap", 1, 7),
        (2, "kept", 2, None),
        (2, "kept", 2, None),
        (3, "duplicate", 2, None),
        (4, "overlap", 4, 9),
        (5, "duplicate", 4, 9),
    ]


@pytest.mark.parametrize("b_type", ["int", "double"])
def test_row_classification_handles_different_numeric_types_and_column_order(
    spark, b_type
):
    train = create_small_df(
        spark, [(1, 5, 7, 0), (2, 7, 5, 0)], "id int, a bigint, b int, label int"
    )
    holdout = create_small_df(spark, [(9, 7, 5.0)], f"id int, b {b_type}, a double")
    assert collect_sorted_rows(classify_training_rows(train, holdout, TOY_ROLES)) == [
        (1, "overlap", 1, 9),
        (2, "kept", 2, None),
    ]


def test_overlap_handles_missing_values_unnormalized_strings_and_duplicate_ids(spark):
    roles = ColumnRoles(row_id="id", target="label", categorical=("x",))
    schema = "id int, a double, b double, x string, label int"
    train_rows = [
        (1, None, 1.0, None, 0),
        (1, float("nan"), 1.0, None, 0),
        (2, 1.0, None, None, 0),
        (None, 0.0, 2.0, " TCP", 1),
        (3, 3.0, 3.0, "udp", None),
    ]
    test_rows = [
        (1, float("nan"), 1.0, None, 0),
        (1, -0.0, 2.0, "tcp", 1),
        (2, 3.0, 3.0, "udp", 1),
    ]
    train = create_small_df(spark, train_rows, schema)
    test = create_small_df(spark, test_rows, schema)
    assert collect_sorted_rows(reconcile_overlap(train, test, roles)) == [
        ("clean_pattern", 4, 3, 3),
        ("clean_record", 3, 2, 2),
        ("dedup_pattern", 3, 3, 3),
        ("raw_record", 2, 1, 1),
    ]
