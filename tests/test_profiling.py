import json
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from flowsieve import RAW_FLOWS
from flowsieve.operators.leaks import sweep_thresholds
from flowsieve.operators.profile import (
    class_balance,
    count_values_by_class,
    compute_histogram,
    missing_profile,
)
from flowsieve.operators.reshape import apply_to_train_and_test
from flowsieve.operators.rule_search import find_best_rules, fit_rule_tree
from flowsieve.plans.profile import profile
from flowsieve.queries import leakage
from flowsieve.queries.inputs import read_cleaned_flows, read_raw_train_test
from flowsieve.sources.tables import create_small_df
from tests.support import (
    get_latest_output_path,
    read_published_json,
    collect_sorted_rows,
)


def test_profile_writes_every_section(spark, awkward_dir, tmp_path):
    profile(*read_raw_train_test(spark, awkward_dir), str(tmp_path))
    report = read_published_json(spark, tmp_path, "report.json")
    assert sum(row["train_share"] for row in report["class_balance"]) == pytest.approx(
        1
    )
    assert all(0 < row["share"] < 1 for row in report["missing"])
    assert all(0 < row["duplicate_share"] < 1 for row in report["duplicates"])
    assert sum(row["column_name"] == "sttl" for row in report["leak_top_values"]) == 8
    assert sum(row["column_name"] == "sttl" for row in report["leak_histograms"]) == 120

    part_files = sorted(
        get_latest_output_path(spark, tmp_path).glob("train_levels/part-*")
    )
    levels = [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]
    services = [row["level"] for row in levels if row["column_name"] == "service"]
    assert services == [None, "-", "dns", "infrequent"]


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_last_histogram_bin_includes_upper_bound(spark, kind):
    df = spark.range(5).selectExpr(f"CAST(id AS {kind}) AS x", "0 AS label")
    bins = compute_histogram(count_values_by_class(df, ["x"], "label"), bins=2)
    assert collect_sorted_rows(bins, "bin", "bin_low", "bin_high", "n_rows") == [
        (0, 0, 2, 2),
        (1, 2, 4, 3),
    ]


def test_threshold_sweep_breaks_ties_by_first_threshold(spark):
    df = create_small_df(spark, [(31, 0), (254, 1)], "x int, label int")
    assert collect_sorted_rows(
        sweep_thresholds(df, "x", "label").filter("is_best"), "threshold"
    ) == [(32,)]
    inverted_df = df.selectExpr("x", "1 - label AS label")
    assert sweep_thresholds(inverted_df, "x", "label").filter("is_best").isEmpty()


def meets(value, threshold):
    return value is not None and value >= threshold


def reference_decision_tree(rows, columns, node=1):
    """Fit a tree by exhaustive search in exact arithmetic. Each row ends with its label."""

    def impurity(subset):
        attacks = sum(row[-1] for row in subset)
        return Fraction(attacks * (len(subset) - attacks), len(subset))

    attacks, splits = sum(row[-1] for row in rows), []
    for col_index in range(len(columns) if node < 8 and 0 < attacks < len(rows) else 0):
        for threshold in {row[col_index] for row in rows} - {None}:
            right = [row for row in rows if meets(row[col_index], threshold)]
            left = [row for row in rows if not meets(row[col_index], threshold)]
            if left:
                splits.append(
                    (
                        impurity(left) + impurity(right),
                        col_index,
                        threshold,
                        left,
                        right,
                    )
                )
    prediction = int(2 * attacks > len(rows))
    if not splits:
        return [(node, len(rows), attacks, None, None, prediction)]
    _, col_index, threshold, left, right = min(splits, key=lambda split: split[:3])
    children = reference_decision_tree(
        left, columns, 2 * node
    ) + reference_decision_tree(right, columns, 2 * node + 1)
    return sorted(
        [
            (node, len(rows), attacks, columns[col_index], threshold, prediction),
            *children,
        ]
    )


def make_closely_spaced_rows(seed):
    """Generate values so close that the best thresholds fall inside buckets, plus a negated column."""
    rng, rows = random.Random(seed), []
    for _ in range(250):
        a = 100 + rng.randrange(400) / 50
        b = rng.choice([None, -rng.random(), 3.0, 3.01])
        rows.append((-a, a, b, int(rng.random() < (0.8 if 102.5 < a < 106 else 0.3))))
    return rows


@pytest.mark.parametrize(
    "rows",
    [
        make_closely_spaced_rows(1),
        [(1 + n // 2 / 1000, 1.0, None, n % 2) for n in range(40)],
        [(1.0, 1.0, None, n % 2) for n in range(4)],
        [],
    ],
    ids=["crowded", "every cut ties", "no cut", "no rows"],
)
def test_rule_tree_matches_exhaustive_search(spark, rows):
    df = create_small_df(spark, rows, "a double, b double, c double, label int")
    assert collect_sorted_rows(
        fit_rule_tree(df, ["a", "b", "c"], "label")
    ) == reference_decision_tree(rows, "abc")


def test_rule_tree_on_flows_matches_exhaustive_search(spark, awkward_dir):
    flows = read_cleaned_flows(spark, awkward_dir)
    columns = RAW_FLOWS.numbers(flows)
    expected = reference_decision_tree(
        collect_sorted_rows(flows, *columns, "label"), columns
    )
    assert collect_sorted_rows(leakage.leak_rule_tree(spark, awkward_dir)) == expected


def test_best_rules_match_exhaustive_search(spark):
    rows, expected = make_closely_spaced_rows(2), []
    rules = {
        "ge": meets,
        "lt": lambda value, threshold: value is not None and value < threshold,
    }
    for col_index, name in enumerate("abc"):
        n_errors, direction, threshold = min(
            (
                sum(rule(row[col_index], threshold) != row[-1] for row in rows),
                direction,
                threshold,
            )
            for direction, rule in rules.items()
            for threshold in {row[col_index] for row in rows} - {None}
        )
        expected.append((name, direction, threshold, len(rows) - n_errors))
    df = create_small_df(spark, rows, "a double, b double, c double, label int")
    assert (
        collect_sorted_rows(
            find_best_rules(df, ["a", "b", "c"], "label").drop("accuracy")
        )
        == expected
    )


def test_report_matches_individual_operators(spark, awkward_dir, tmp_path):
    train, test = read_raw_train_test(spark, awkward_dir)
    train = train.withColumn("id", F.nullif("id", F.col("id") - F.col("id") % 3))
    profile(train, test, str(tmp_path))
    report = read_published_json(spark, tmp_path, "report.json")
    for section, expected_df in {
        "class_balance": class_balance(train, test, "label"),
        "missing": apply_to_train_and_test(train, test, missing_profile, "label"),
        "leak_rules": sweep_thresholds(train, "sttl", "label"),
    }.items():
        actual = sorted(
            tuple(row[name] for name in expected_df.columns) for row in report[section]
        )
        assert actual == sorted(expected_df.collect())
