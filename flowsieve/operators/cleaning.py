"""Static cleaning rules and column selection by role. Nothing here is fitted to the data."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import explode_rows, column, quoted
from flowsieve.functions.metrics import safe_divide
from flowsieve.functions.values import (
    clamp_flag,
    coerce_numeric,
    fill_zero,
    normalize_category,
)
from flowsieve.roles import ColumnRoles


class _CleaningRule(NamedTuple):
    rule: str
    name: str
    before: Column
    after: Column


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that all missing values compare as equal."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in float_columns}
    )


def clean(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Parse numeric strings, zero-fill missing values, clamp flags and normalize categories.

    Cleaning is row-wise and idempotent. Rules for absent columns are skipped.
    """
    return nan_to_null(df).withColumns(
        {rule.name: rule.after for rule in _build_cleaning_rules(df, roles)}
    )


def get_passthrough_predictors(df: DataFrame, roles: ColumnRoles) -> list[str]:
    """Return the predictors with no cleaning rule. Cleaning only converts their NaNs to null."""
    cleaned_columns = {rule.name for rule in _build_cleaning_rules(df, roles)}
    return [name for name in roles.predictors(df) if name not in cleaned_columns]


def cleaning_impact(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return the count and fraction of values changed, per rule and column."""
    rules = list(_build_cleaning_rules(df, roles))
    counts = nan_to_null(df).agg(
        F.count("*").alias("n_rows"),
        F.array(*(F.count_if(_is_changed_by(rule)) for rule in rules)).alias("changes"),
    )
    return counts.select(
        explode_rows(
            {
                "rule": rule.rule,
                "column_name": rule.name,
                "changed": F.col("changes")[position],
            }
            for position, rule in enumerate(rules)
        ),
        "n_rows",
    ).select(
        "rule",
        "column_name",
        "changed",
        safe_divide("changed", "n_rows").alias("share"),
    )


def select_features_and_target(
    df: DataFrame,
    roles: ColumnRoles,
    include_leaks: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the row id, `keep` columns, predictors and integer label, which must be 0 or 1."""
    label = column(roles.target).try_cast("double")
    validated_label = F.when(label.isin(0, 1), label.cast("int")).otherwise(
        F.raise_error(f"{roles.target} must be 0 or 1")
    )
    columns = [roles.row_id, *keep, *roles.predictors(df, include_leaks), roles.target]
    return df.selectExpr(*map(quoted, columns)).withColumn(
        roles.target, validated_label
    )


def _build_cleaning_rules(df: DataFrame, roles: ColumnRoles) -> Iterator[_CleaningRule]:
    """Yield the cleaning rules in order, chaining rules that apply to the same column."""
    string_columns = get_string_columns(df)
    rule_specs = [
        (
            "coerce",
            [name for name in roles.numerals if name in string_columns],
            coerce_numeric,
        ),
        ("fill_zero", roles.zero_filled, fill_zero),
        ("clamp", roles.flags, clamp_flag),
        ("normalize", roles.categorical, normalize_category),
    ]
    column_exprs: dict[str, Column] = {}
    for rule_name, columns, transform in rule_specs:
        for name in (name for name in columns if name in df.columns):
            before = column_exprs[name] if name in column_exprs else column(name)
            column_exprs[name] = transform(before)
            yield _CleaningRule(rule_name, name, before, column_exprs[name])


def _is_changed_by(rule: _CleaningRule) -> Column:
    if rule.rule == "coerce":
        return rule.before.isNotNull() & rule.after.isNull()
    return ~rule.before.eqNullSafe(rule.after)
