import pytest
from pyspark.errors import PySparkException

from flowsieve import RAW_FLOWS
from flowsieve.functions.values import threshold_rule
from flowsieve.operators.cleaning import clean, select_features_and_target
from flowsieve.sources.tables import read_table, create_small_df
from tests.support import make_flow, make_flows_df, collect_sorted_rows

NAN = float("nan")


def collect_cleaned_values(spark, column_name, data_type, values):
    df = create_small_df(spark, zip(values), f"{column_name} {data_type}")
    return [row[0] for row in clean(df, RAW_FLOWS).collect()]


def test_numeric_strings_are_parsed_and_invalid_values_become_zero(spark):
    valid_cases = {" 2 ": 2, "1.50": 1.5, "+1": 1, "2e1": 20, ".5": 0.5, "-3.": -3}
    invalid_cases = dict.fromkeys(
        [" ", "", "junk", "nan", "1d", "0x2", "Infinity", "1 2", "2\n", None], 0
    )
    cases = valid_cases | invalid_cases
    assert collect_cleaned_values(spark, "ct_ftp_cmd", "string", cases) == list(
        cases.values()
    )


def test_flags_are_filled_truncated_and_clipped_at_upper_bound_only(spark):
    values = [None, NAN, 0.0, 0.9, 2.0, 4.0, -3.0]
    assert collect_cleaned_values(spark, "is_ftp_login", "double", values) == [
        0,
        0,
        0,
        0,
        1,
        1,
        -3,
    ]


def test_categories_are_lowercased_and_trimmed_preserving_nulls(spark):
    cases = {
        "FIN": "fin",
        "\tFin\n": "fin",
        "\N{NO-BREAK SPACE}NÉ \N{EM SPACE}": "né",
        "a  b  ": "a  b",
        "-": "-",
        "  ": "",
        None: None,
    }
    assert collect_cleaned_values(spark, "state", "string", cases) == list(
        cases.values()
    )


def test_long_internal_whitespace_in_category_is_preserved(spark):
    category = "a" + " " * 300_000 + "b"
    assert collect_cleaned_values(spark, "proto", "string", [category + " "]) == [
        category
    ]


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = clean(read_table(spark, awkward_dir, "flows_train"), RAW_FLOWS)
    assert collect_sorted_rows(clean(cleaned_df, RAW_FLOWS)) == collect_sorted_rows(
        cleaned_df
    )


def test_threshold_rule_returns_zero_for_missing_values(spark):
    df = create_small_df(spark, zip([31.0, 32.0, NAN, None]), "x double")
    assert [row[0] for row in df.select(threshold_rule(df.x, 32)).collect()] == [
        0,
        1,
        0,
        0,
    ]


def test_roles_exclude_non_predictor_columns(spark):
    flows_df = make_flows_df(spark, []).selectExpr(
        "'train' AS src", "*", "'val' AS split"
    )
    assert len(RAW_FLOWS.predictors(flows_df)) == 42
    assert len(RAW_FLOWS.numbers(flows_df, include_leaks=False)) == 36
    assert RAW_FLOWS.categories(flows_df.drop("service")) == ["proto", "state"]


@pytest.mark.parametrize("label", [None, 2])
def test_non_binary_label_raises(spark, label):
    flows_df = make_flows_df(spark, [make_flow(1), make_flow(2, label=label)])
    with pytest.raises(PySparkException, match="label must be 0 or 1"):
        select_features_and_target(flows_df, RAW_FLOWS).collect()
