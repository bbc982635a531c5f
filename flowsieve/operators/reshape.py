"""Union and unpivot helpers that let one aggregation cover multiple tables and columns."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import format_columns_sql
from flowsieve.sources.tables import create_small_df


def union_with_source(**tables: DataFrame) -> DataFrame:
    """Union the tables by name, adding a leading `src` column with each table's keyword."""
    tagged_dfs = (df.select(F.lit(src).alias("src"), "*") for src, df in tables.items())
    return reduce(DataFrame.unionByName, tagged_dfs)


def apply_to_train_and_test(
    train: DataFrame, test: DataFrame, operator: Callable[..., DataFrame], *args
) -> DataFrame:
    """Apply an operator to train and test separately, and union the results."""
    return union_with_source(train=operator(train, *args), test=operator(test, *args))


def numeric_cells(
    df: DataFrame, columns: Sequence[str], *keep: str | Column, kind: str = "double"
) -> DataFrame:
    """Unpivot to rows of `keep`, the column's `position` in `columns` and `value` (NaN as null)."""
    cast_template = (
        "nanvl(CAST({c} AS double), NULL)"
        if kind == "double"
        else f"CAST({{c}} AS {kind})"
    )
    cells = F.expr(
        f"CAST(array({format_columns_sql(cast_template, columns)}) AS array<{kind}>)"
    )
    return df.select(*keep, F.posexplode(cells).alias("position", "value"))


def unpivot_levels(
    df: DataFrame, columns: Sequence[str], *keep: str | Column
) -> DataFrame:
    """Unpivot to rows of `keep`, `column_name` and the unnormalized string `level`."""
    levels = F.expr(
        f"CAST(array({format_columns_sql('CAST({c} AS string)', columns)}) AS array<string>)"
    )
    names = F.lit(list(columns)).cast("array<string>")
    cells = df.select(*keep, F.posexplode(levels).alias("column_name", "level"))
    return cells.withColumn("column_name", names[F.col("column_name")])


def fill_missing_summaries(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add zero-filled rows for any `columns` missing from a summary keyed by `column_name`."""
    names_df = create_small_df(summary.sparkSession, zip(columns), "column_name string")
    return names_df.join(summary, "column_name", "left").fillna(0)
