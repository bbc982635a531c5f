import random
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from itertools import combinations

import pyarrow as pa
import pytest

from flowsieve.operators import near_twins as search
from flowsieve.operators import twin_buckets
from flowsieve.operators.near_twins import generate_mask_levels, near_twins
from flowsieve.queries import leakage
from flowsieve.roles import ColumnRoles
from flowsieve.sources.scratch import staged_table
from flowsieve.sources.tables import create_small_df
from tests.support import make_flow, collect_sorted_rows, write_tables

NAMES = ["pattern", "a.b", "key", "row", "mask", "first", "id", "label"]
ROLES = ColumnRoles(row_id="n", target="y")


def table(spark, rows):
    return create_small_df(
        spark, rows, ", ".join(f"`{name}` int" for name in ["n", "y", *NAMES])
    )


def reference_near_duplicates(train, holdout, max_distance):
    for row_id, label, *values in holdout:
        candidates = []
        for train_id, train_label, *train_values in train:
            differing_cols = [
                name for name, a, b in zip(NAMES, values, train_values) if a != b
            ]
            candidates.append(
                (len(differing_cols), train_id, train_label, differing_cols)
            )
        distance, *nearest, differing_cols = min(candidates)
        yield row_id, label, *(
            (*nearest, distance, differing_cols)
            if distance <= max_distance
            else [None] * 4
        )


@pytest.mark.parametrize(
    ("n_columns", "max_distance"), [(39, 2), (9, 3), (7, 1), (5, 0), (2, 2)]
)
def test_mask_levels_cover_all_column_subsets_up_to_max_distance(
    n_columns, max_distance
):
    covered = [set(range(n_columns))]
    for n_groups, child_masks in generate_mask_levels(n_columns, max_distance):
        columns_by_mask = {}
        for parent_columns, masks in zip(covered, child_masks, strict=True):
            for mask in masks:
                columns = {
                    c for c in range(n_columns) if c % n_groups in mask["groups"]
                }
                assert (
                    columns <= parent_columns
                    and columns_by_mask.setdefault(mask["mask"], columns) is columns
                )
        covered = [columns_by_mask[mask_id] for mask_id in range(len(columns_by_mask))]
    sizes = range(max_distance + 1)
    assert covered == [
        set(c) for size in sizes for c in combinations(range(n_columns), size)
    ]


@pytest.mark.parametrize(("max_distance", "few_rows"), [(0, 16), (2, 0), (3, 3)])
def test_near_duplicates_match_brute_force_search(
    spark, monkeypatch, max_distance, few_rows
):
    monkeypatch.setattr(search, "_FEW_ROWS", few_rows)
    rng = random.Random(max_distance)
    ids = rng.sample(range(-500, 500), 500)
    rows = [(n, n % 2, *rng.choices([0, 1, None, n], [8, 2, 1, 3], k=8)) for n in ids]
    train = rows[:300]
    holdout = rows[280:] + rows[-3:]
    matches = near_twins(
        table(spark, train), table(spark, holdout), ROLES, max_distance
    )
    expected = sorted(reference_near_duplicates(train, holdout, max_distance))
    assert collect_sorted_rows(matches) == expected
    assert {row[4] for row in expected} == {None, *range(max_distance + 1)}


def test_many_similar_rows_do_not_cause_join_explosion(
    spark, monkeypatch, no_broadcasts
):
    pair_counts = []
    original_closest = search._closest

    def spy_closest(pairs, *args):
        pair_counts.append(pairs.count())
        return original_closest(pairs, *args)

    monkeypatch.setattr(search, "_closest", spy_closest)
    rows = [(n, 1, n, 0, 0, n, 0, 0, n * (n % 2), 0) for n in range(2, 6000)]
    matches = near_twins(table(spark, rows[:3000]), table(spark, rows[3000:]), ROLES)
    assert collect_sorted_rows(matches.groupBy("train_id").count()) == [
        (None, 1499),
        (2, 1499),
    ]
    assert pair_counts == [1499]


def test_staged_row_count_stays_linear_for_sparse_and_dense_buckets(spark, monkeypatch):
    staged_counts = []

    @contextmanager
    def spy_staged_table(df, purpose):
        with staged_table(df, purpose) as staged_df:
            staged_counts.append(staged_df.count())
            yield staged_df

    monkeypatch.setattr(search, "staged_table", spy_staged_table)
    rng = random.Random(0)
    for n_rows in (120, 1200):
        staged_counts.clear()
        rows = [(n, n % 2, *rng.choices(range(3), k=8)) for n in range(n_rows)]
        train = rows[: n_rows // 2]
        holdout = rows[n_rows // 2 :]
        matches = near_twins(table(spark, train), table(spark, holdout), ROLES)
        assert collect_sorted_rows(matches) == sorted(
            reference_near_duplicates(train, holdout, 2)
        )
        assert sum(staged_counts) < 1.5 * n_rows


def test_oversized_buckets_and_saturated_prefilter_preserve_all_matches(
    spark, monkeypatch
):
    for name, value in {
        "_BUCKET_ROWS": 12,
        "_PART_ROWS": 200,
        "_SCREEN_WORDS": 2,
    }.items():
        monkeypatch.setattr(search, name, value)
    rng = random.Random(4)
    ids = rng.sample(range(-500, 500), 500)
    rows = [(n, n % 2, *rng.choices([0, 1, None, n], [8, 2, 1, 3], k=8)) for n in ids]
    train = rows[:300] + [(n, 1, *rows[0][2:]) for n in range(-540, -500)]
    holdout = rows[280:] + [(n, 0, *rows[0][2:]) for n in range(500, 540)]
    matches = near_twins(table(spark, train), table(spark, holdout), ROLES)
    assert collect_sorted_rows(matches) == sorted(
        reference_near_duplicates(train, holdout, 2)
    )


def test_find_closest_pairs_avoids_quadratic_comparisons_on_similar_rows(monkeypatch):
    pair_counts = []
    original_pairs = twin_buckets._pairs

    def spy_pairs(*args):
        pairs = original_pairs(*args)
        pair_counts.append(len(pairs[0]))
        return pairs

    monkeypatch.setattr(twin_buckets, "_pairs", spy_pairs)
    data = {
        "src": ["train"] * 3000 + ["test"] * 3000,
        "row": [{"id": n, "label": 0} for n in range(6000)],
        "pattern": [dict(zip(NAMES, (n, 0, 0, n, 0, 0, 0, 0))) for n in range(6000)],
        "mask": [0] * 6000,
    }
    matches = twin_buckets.find_closest_pairs(
        pa.table(data), list(generate_mask_levels(8, 2)), 2, 16
    )
    assert matches["other"].to_pylist() == [{"id": 0, "label": 0}] * 3000
    assert sum(pair_counts) == 3000


def test_matching_uses_spark_equality_across_types_and_orders_null_ids_first(spark):
    schema = (
        "n string, y int, x double, at timestamp, price decimal(5, 2), ports array<int>"
    )
    noon, night = (datetime(2024, 1, 1, hour, tzinfo=UTC) for hour in (12, 23))
    train = [
        ("b", 0, -0.0, noon, Decimal("1.50"), [1, 2]),
        ("a", 1, float("nan"), night, None, None),
        (None, 0, float("nan"), night, None, []),
    ]
    holdout = [
        ("p", 0, 0.0, noon, Decimal("1.50"), [2, 1]),
        ("q", 1, float("nan"), night, None, [3]),
        ("r", 1, None, noon, None, None),
    ]
    train, holdout = (create_small_df(spark, rows, schema) for rows in (train, holdout))
    assert collect_sorted_rows(near_twins(train, holdout, ROLES, 1)) == [
        ("p", 0, "b", 0, 1, ["ports"]),
        ("q", 1, None, 0, 1, ["ports"]),
        ("r", 1, None, None, None, None),
    ]


def test_audit_ignores_leakage_columns_formatting_and_removed_overlap(spark, tmp_path):
    train = [
        make_flow(1, sbytes=5),
        make_flow(2, sbytes=5, sttl=254, proto=" TCP", label=1),
        make_flow(3, sbytes=9, dur=float("nan"), state="con"),
        make_flow(4, sbytes=8, dur=None, state="req"),
    ]
    test = [
        make_flow(1, sbytes=5),
        make_flow(2, dur=None, state="int"),
        make_flow(3, dur=1.0, spkts=1, dpkts=1),
    ]
    data_dir = write_tables(tmp_path, {"flows_train": train, "flows_test": test})
    assert collect_sorted_rows(leakage.near_twin_audit(spark, data_dir)) == [
        (1, 0, 2, 1, 0, []),
        (2, 0, 3, 0, 2, ["state", "sbytes"]),
        (3, 0, None, None, None, None),
    ]
