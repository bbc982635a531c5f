"""Check each estimate against the exact result to verify its documented error bound."""

import math
import random
from collections import Counter
from pathlib import Path

import pytest

from flowsieve import RAW_FLOWS, STORED_FLOWS
from flowsieve.features.numeric import fit_numeric
from flowsieve.operators.estimates import estimate_average_precision
from flowsieve.operators.holdout_screen import HoldoutBloomFilter
from flowsieve.queries import estimating, preparation_sql, scoring_sql
from flowsieve.queries.inputs import (
    read_cleaned_flows,
    read_cleaned_train_test,
    read_train_split,
)
from flowsieve.sources.tables import create_small_df
from tests.support import collect_sorted_rows, run_sql, reference_average_precision


@pytest.fixture(params=["awkward_dir", "sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantiles(stats, values):
    non_missing = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    imputed = sorted(non_missing + [stats.median] * (len(values) - len(non_missing)))
    assert stats.present == len(non_missing)
    for estimate, q in [(stats.q1, 0.25), (stats.median, 0.5), (stats.q3, 0.75)]:
        sorted_values = non_missing if q == 0.5 else imputed
        min_rank = max(math.floor((q - 0.001) * len(sorted_values)), 1)
        max_rank = min(
            math.ceil((q + 0.001) * len(sorted_values)) + 1, len(sorted_values)
        )
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_flow_quantiles_are_within_rank_error(spark, data_dir):
    train_df = read_train_split(spark, data_dir)
    values = train_df.toArrow().to_pydict()
    estimates = estimating.approx_scaler_fit(spark, data_dir).collect()
    expected_columns = {
        name for name in STORED_FLOWS.numbers(train_df) if set(values[name]) - {None}
    }
    assert {row.column_name for row in estimates} == expected_columns
    for row in estimates:
        assert_near_quantiles(row, values[row.column_name])


def test_large_column_quantiles_are_within_rank_error(spark):
    df = spark.range(200_000).selectExpr(
        "IF(id % 9 = 0, NULL, 100 + sqrt(id) / 100) AS x"
    )
    assert_near_quantiles(
        fit_numeric(df, ["x"], 0.001)["x"], df.toArrow()["x"].to_pylist()
    )


def test_distinct_counts_are_within_three_percent(spark, data_dir):
    train_rows, test_rows = (
        collect_sorted_rows(df.drop("id"))
        for df in read_cleaned_train_test(spark, data_dir)
    )
    rows_by_src = {
        "train": train_rows,
        "test": test_rows,
        "both": train_rows + test_rows,
    }
    estimates = estimating.approx_duplicate_profile(spark, data_dir).collect()
    assert {row.src: row.n_rows for row in estimates} == {
        src: len(rows_by_src[src]) for src in rows_by_src
    }
    for row in estimates:
        exact_counts = [
            len(set(rows_by_src[row.src])),
            len({record[:-2] for record in rows_by_src[row.src]}),
        ]
        assert [row.distinct_records, row.distinct_patterns] == pytest.approx(
            exact_counts, rel=0.03
        )


def test_frequent_values_are_included_and_rare_values_are_excluded(spark, data_dir):
    flows_df = read_cleaned_flows(spark, data_dir)
    values = flows_df.toArrow().to_pydict()
    class_counts = Counter(values["label"])
    exact_counts = Counter(
        (name, label, float(value))
        for name in RAW_FLOWS.numbers(flows_df)
        for label, value in zip(values["label"], values[name], strict=True)
        if value is not None
    )
    estimates = {
        row[:3]: row
        for row in estimating.approx_frequent_values(spark, data_dir).collect()
    }
    assert {
        key for key, n in exact_counts.items() if n >= 0.02 * class_counts[key[1]]
    } <= set(estimates)
    for key, row in estimates.items():
        assert row.class_rows == class_counts[row.label]
        assert exact_counts[key] >= 0.01 * row.class_rows
        assert abs(row.n_rows - exact_counts[key]) <= 0.005 * row.class_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    row_outcomes = run_sql(data_dir, preparation_sql.ROW_FATES).to_pylist()
    suspect_by_id = dict(
        collect_sorted_rows(
            estimating.approx_overlap_screen(spark, data_dir), "id", "suspect"
        )
    )
    assert len(suspect_by_id) == len(row_outcomes)
    assert all(
        suspect_by_id[row["id"]] for row in row_outcomes if row["test_id"] is not None
    )
    retained_row_flags = [
        suspect_by_id[row["id"]] for row in row_outcomes if row["fate"] == "kept"
    ]
    assert sum(retained_row_flags) <= 0.01 * len(retained_row_flags)


def test_bloom_filter_is_compact_and_works_without_broadcast(
    spark, sample_dir, tmp_path, no_broadcasts
):
    holdout_df = read_cleaned_flows(spark, sample_dir, "flows_test")
    HoldoutBloomFilter.build(holdout_df, RAW_FLOWS).save(str(tmp_path))
    stored_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert stored_bytes < Path(sample_dir, "flows_test.parquet").stat().st_size / 10

    bloom_filter = HoldoutBloomFilter.load(spark, str(tmp_path))
    assert bloom_filter.screen(holdout_df, RAW_FLOWS).filter("NOT suspect").isEmpty()
    with pytest.raises(ValueError, match="same types"):
        bloom_filter.screen(
            holdout_df.withColumn("sbytes", holdout_df.sbytes / 1), RAW_FLOWS
        )


def test_average_precision_is_within_error_bound(spark, data_dir):
    exact_rows = run_sql(
        data_dir, f"{scoring_sql.AVERAGE_PRECISION} ORDER BY ALL"
    ).to_pylist()
    estimates = sorted(estimating.approx_average_precision(spark, data_dir).collect())
    assert [row.asDict() for row in estimates] == [
        pytest.approx(row, abs=0.005) for row in exact_rows
    ]


def test_tightly_clustered_scores_fall_back_to_exact_average_precision(spark):
    rng = random.Random(3)
    scores = {
        "spread": [rng.random() for _ in range(2000)],
        "crowded": [0.6 + rng.random() * 1e-9 for _ in range(2000)],
    }
    labels = [int(rng.random() < n / 2000) for n in range(2000)]
    rows = [
        (run, labels[n], score)
        for run in scores
        for n, score in enumerate(sorted(scores[run]))
    ]
    scored_df = create_small_df(spark, rows, "run string, label int, score double")
    pr_auc_by_run = dict(
        collect_sorted_rows(
            estimate_average_precision(scored_df, ["run"]), "run", "pr_auc"
        )
    )
    exact_pr_auc = reference_average_precision(labels, range(2000))
    assert pr_auc_by_run["spread"] == pytest.approx(exact_pr_auc, abs=0.005)
    assert pr_auc_by_run["crowded"] == pytest.approx(exact_pr_auc, abs=1e-6)
