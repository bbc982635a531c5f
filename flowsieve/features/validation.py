"""Validation checks that reject invalid features before model training."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flowsieve.features.transformers import FeatureTransformer
from flowsieve.functions.values import is_present
from flowsieve.sources.tables import create_small_df


class FeatureValidationError(ValueError):
    """Transformed rows have missing values or do not match the transformer's declared features."""


def validate_transformers(
    splits: DataFrame,
    transformers: Mapping[str, FeatureTransformer],
    *extra_aggs: Column,
) -> dict[str, list[Row]]:
    """Apply all transformers to all rows in one scan, and raise if any output is invalid.

    Returns, per transformer and `split`, the row count (`n_rows`), the count of rows with missing
    values (`missing`), and any `extra_aggs`, which are computed in the same scan.
    """
    checks = []
    for name, transformer in transformers.items():
        splits = transformer.look_up(splits)
        features = transformer.array()
        checks.append(
            F.struct(
                F.lit(name).alias("name"),
                F.count("*").alias("n_rows"),
                F.count_if(_has_missing_values(features)).alias("missing"),
                F.count_if(F.size(features) != len(transformer.features)).alias(
                    "misshapen"
                ),
            )
        )
    results = (
        splits.groupBy("split").agg(F.inline(F.array(*checks)), *extra_aggs).collect()
    )
    _raise_on_violations(
        "missing values", ((row.name, row.split) for row in results if row.missing)
    )
    _raise_on_violations(
        "other features", ((row.name, row.split) for row in results if row.misshapen)
    )
    return {name: [row for row in results if row.name == name] for name in transformers}


def feature_ranges(splits: DataFrame, transformer: FeatureTransformer) -> DataFrame:
    """Return each feature's range per split. Raises on missing values or mismatched features."""
    value = F.col("value")
    ranges = (
        transformer.with_array(splits, "_features")
        .select("split", F.posexplode("_features").alias("position", "value"))
        .groupBy("split", "position")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~is_present(value)).alias("missing"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    results = sorted(ranges.collect())
    expected = {
        (row.split, i) for row in results for i in range(len(transformer.features))
    }
    _raise_on_violations(
        "missing values", ((row.split, row.position) for row in results if row.missing)
    )
    _raise_on_violations(
        "other features", expected ^ {(row.split, row.position) for row in results}
    )
    return create_small_df(splits.sparkSession, results, ranges.schema)


def _has_missing_values(features: Column) -> Column:
    """Check whether an array contains NaN or null; `array_contains` returns null for the latter."""
    return F.coalesce(F.array_contains(features, float("nan")), F.lit(True))


def _raise_on_violations(reason: str, violations: Iterable[tuple]) -> None:
    if violations := list(violations):
        raise FeatureValidationError(f"transformed rows have {reason}: {violations}")
