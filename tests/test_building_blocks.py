"""Check the skew-resistant join, running total and rank operators against brute-force results."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from flowsieve.operators import joins, order_statistics
from flowsieve.operators.order_statistics import OrderStatistics
from flowsieve.operators.running import number_rows, add_running_totals
from flowsieve.sources.tables import create_small_df
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def shuffle_partitions(spark):
    original = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", n)
    spark.conf.set("spark.sql.shuffle.partitions", original)


@pytest.fixture
def tiny_intervals(monkeypatch):
    """Lower the limits so that a few hundred rows need as many passes as billions would."""
    monkeypatch.setattr(order_statistics, "SLICES", 8)
    monkeypatch.setattr(order_statistics, "LISTED_ROWS", 4)


def get_max_partition_rows(df):
    return max(row[1] for row in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_regular_join(
    spark, no_broadcasts, shuffle_partitions, how
):
    shuffle_partitions(16)
    skewed_df = spark.range(6000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 6000, 3).selectExpr("id AS key", "-id AS value")
    joined_df = joins.salted_join(skewed_df, lookup_df, "key", ["id"], how)
    columns = ("id", "key", "value")
    assert collect_sorted_rows(joined_df, *columns) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how), *columns
    )
    assert get_max_partition_rows(joined_df) < 1000


def test_hundreds_of_hot_keys_are_all_salted(spark, shuffle_partitions):
    shuffle_partitions(100)
    skewed_df = spark.range(60_000).selectExpr("IF(id < 50000, id % 200, id) AS key")
    salt_counts = joins._find_hot_keys(joins._add_key_digest(skewed_df, "key"))
    assert len(salt_counts) == 200 and set(salt_counts.values()) == {2}


def test_materialized_table_is_not_shuffled_or_sorted_again(spark, no_broadcasts):
    df = spark.range(50).selectExpr("struct(id % 7 AS a) AS key", "id")
    lookup_df = joins.materialize_for_joins(df.groupBy("key").count(), "key")
    joined_df = joins.wide_key_join(df, lookup_df, "key")
    plan = get_physical_plan(joined_df)
    assert (plan.count("Exchange"), plan.count("Sort ["), joined_df.count()) == (
        1,
        1,
        50,
    )


def test_distinct_join_keys_do_not_match_on_hash_collision(spark):
    """`xxhash64` skips nulls, so these two keys have the same hash."""
    keys_df = create_small_df(
        spark, [(1, None, 1), (2, 1, None)], "id int, a int, b int"
    )
    keys_df = keys_df.select("id", F.struct("a", "b").alias("key"))
    assert keys_df.select(F.xxhash64("key")).distinct().count() == 1
    joined_df = joins.wide_key_join(
        keys_df, keys_df.withColumnRenamed("id", "other"), "key"
    )
    assert collect_sorted_rows(joined_df, "id", "other") == [(1, 1), (2, 2)]


def test_broadcasts_only_tables_below_size_threshold(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    df = spark.range(10)
    for length, expect_broadcast in [(10, True), (200, False)]:
        lookup_df = df.select("id", F.lit("x" * length).alias("text"))
        plan = get_physical_plan(joins.balanced_join(df, lookup_df, "id", ["id"]))
        assert ("Broadcast" in plan) == expect_broadcast


@pytest.mark.parametrize("partitions", [1, 7])
def test_running_totals_match_reference_cumulative_sum(
    spark, shuffle_partitions, partitions
):
    shuffle_partitions(partitions)
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "b", None]), n, rng.randrange(9)) for n in range(400)
    ]
    df = create_small_df(
        spark, rng.sample(rows, len(rows)), "g string, at int, n bigint"
    )
    expected = set()
    for group in ("a", "b", None):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        totals = list(accumulate(row[2] for row in group_rows))
        expected |= {
            (*row, running_total, totals[-1])
            for row, running_total in zip(group_rows, totals, strict=True)
        }
    assert (
        set(collect_sorted_rows(add_running_totals(df, ["g"], [F.desc("at")], ["n"])))
        == expected
    )


def test_row_numbering_distributes_large_group_across_partitions(
    spark, shuffle_partitions
):
    shuffle_partitions(16)
    df = spark.range(8000).withColumn("g", F.lit("a"))
    numbered_df = number_rows(df, ["g"], [F.asc("id")], "place")
    assert numbered_df.filter("place != id + 1").isEmpty()
    assert get_max_partition_rows(numbered_df.filter("place > 0")) < 1000


def test_order_statistics_are_exact_on_pathological_distributions(
    spark, tiny_intervals
):
    rng = random.Random(2)
    columns = {
        "crowded": [1 + n * 2**-50 for n in range(300)],
        "vast": [
            rng.choice([-1, 1]) * 10.0 ** rng.uniform(-300, 300) for _ in range(300)
        ],
        "tied": [rng.choice([0.0, -0.0, 5.0, 5.01]) for _ in range(300)],
    }
    rows = [*zip(*columns.values(), strict=True), (None, float("nan"), None)]
    df = create_small_df(spark, rows, "crowded double, vast double, tied double")
    stats = OrderStatistics(df, list(columns))
    ranks = [0, 1, 149, 150, 222, 299]
    assert (set(stats.present.values()), set(stats.missing.values())) == ({300}, {1})
    assert stats.values_at(dict.fromkeys(columns, ranks)) == {
        name: {rank: sorted(values)[rank] for rank in ranks}
        for name, values in columns.items()
    }


def test_order_statistics_preserve_bigint_precision(spark, tiny_intervals):
    values = [-(2**63), *(2**63 - 1 - n for n in range(100))]
    stats = OrderStatistics(
        create_small_df(spark, zip(values), "x bigint"), ["x"], "bigint"
    )
    assert stats.values_at({"x": [0, 50]}) == {
        "x": {0: -(2**63), 50: sorted(values)[50]}
    }
