"""Column-level profiling of raw tables. Each summary takes one scan with map-side aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.defaults import HISTOGRAM_BINS, TOP_VALUES
from flowsieve.functions.columns import explode_rows, column, alias_columns, quoted
from flowsieve.functions.metrics import safe_divide
from flowsieve.functions.values import (
    NUMBER_PATTERN,
    coerce_numeric,
    is_present,
    matches,
    strip_whitespace,
)
from flowsieve.operators.cleaning import nan_to_null, get_string_columns
from flowsieve.operators.reshape import (
    apply_to_train_and_test,
    fill_missing_summaries,
    unpivot_levels,
    numeric_cells,
)
from flowsieve.roles import ColumnRoles
from flowsieve.sources.tables import create_small_df

CLASS_NAMES = {0: "normal", 1: "attack"}


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row count, column count and column names."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        F.lit(df.columns).alias("column_names"),
    )


def class_balance(train: DataFrame, test: DataFrame, target: str) -> DataFrame:
    """Return each class's row count and share in train and test, including classes with no rows."""

    def build_class_summary(label: int, class_name: str) -> dict:
        row = {"label": label, "class_name": class_name}
        for src in ("train", "test"):
            in_source = F.col("src") == src
            row[f"{src}_rows"] = F.count_if(in_source & (column(target) == label))
            row[f"{src}_share"] = safe_divide(row[f"{src}_rows"], F.count_if(in_source))
        return row

    labels = apply_to_train_and_test(train, test, lambda df: df.select(column(target)))
    return labels.select(
        explode_rows(build_class_summary(*entry) for entry in CLASS_NAMES.items())
    )


def missing_profile(df: DataFrame, target: str) -> DataFrame:
    """Rank columns with nulls or NaN by missing count, and count the attacks among those rows."""
    columns = sorted(df.columns)
    # These structs sort by ascending non-null count, then by column name.
    summaries = ", ".join(
        f"struct(count({name}) AS present, {index} AS place, "
        f"count_if({name} IS NULL AND {quoted(target)} = 1) AS missing_attacks)"
        for index, name in enumerate(map(quoted, columns))
    )
    n_missing = F.col("n_rows") - F.col("col.present")
    return (
        nan_to_null(df)
        .selectExpr(
            "count(*) AS n_rows", f"sort_array(array({summaries})) AS summaries"
        )
        .select("n_rows", F.posexplode("summaries"))
        .filter(n_missing > 0)
        .select(
            F.lit(columns)[F.col("col.place")].alias("column_name"),
            n_missing.alias("missing"),
            "col.missing_attacks",
            (n_missing / F.col("n_rows")).alias("share"),
            (F.col("pos") + 1).alias("position"),
        )
    )


def text_column_audit(df: DataFrame) -> DataFrame:
    """Count the null, blank, numeric and other values in each string column."""
    columns = get_string_columns(df)
    text = F.col("level")
    kind = (
        F.when(text.isNull(), "nulls")
        .when(matches(text, NUMBER_PATTERN), "numerals")
        .when(strip_whitespace(text) == "", "blanks")
        .otherwise("others")
    )
    counts = {
        k: F.count_if(F.col("kind") == k)
        for k in ("nulls", "blanks", "numerals", "others")
    }
    cells = unpivot_levels(df, columns).withColumn("kind", kind)
    return fill_missing_summaries(
        cells.groupBy("column_name").agg(*alias_columns(**counts)), columns
    )


def numeric_ranges(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return the count, min and max of each numeric predictor before imputation or clipping."""
    columns = roles.numbers(df)
    parsed = {
        name: coerce_numeric(column(name))
        for name in get_string_columns(df)
        if name in columns
    }
    stats = (
        numeric_cells(df.withColumns(parsed), columns)
        .groupBy("position")
        .agg(
            *alias_columns(
                present=F.count("value"),
                min_value=F.min("value"),
                max_value=F.max("value"),
            )
        )
    )
    names_df = create_small_df(
        df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    return (
        names_df.join(stats, "position", "left").drop("position").fillna(0, "present")
    )


def count_values_by_class(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Count the occurrences of each non-missing value per numeric column and class."""
    return (
        df.unpivot(
            column(target).alias("label"),
            [*map(quoted, columns)],
            "column_name",
            "value",
        )
        .filter(is_present(F.col("value")) & F.col("label").isNotNull())
        .groupBy("column_name", "label", "value")
        .agg(F.count("*").alias("n_rows"))
    )


def get_top_values(value_counts: DataFrame, top_n: int = TOP_VALUES) -> DataFrame:
    """Return the most frequent values per column and class from `count_values_by_class` output.

    Ties are broken by ascending value. Spark applies the limit within each task before the shuffle,
    which avoids sorting an entire class.
    """
    frequency_window = Window.partitionBy("column_name", "label").orderBy(
        F.desc("n_rows"), "value"
    )
    return (
        value_counts.withColumn("position", F.row_number().over(frequency_window))
        .filter(F.col("position") <= top_n)
        .select("column_name", "label", "position", "value", "n_rows")
    )


def compute_histogram(value_counts: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute equal-width histograms from `count_values_by_class` output, including empty bins.

    Bins span each class's own range, and the last bin includes the maximum. A range with a single
    value is extended by 0.5 on each side.
    """
    keys = ["column_name", "label"]
    ranges = value_counts.groupBy(*keys).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )

    # Bin integers with decimal arithmetic so rounding cannot put an edge value in the wrong bin.
    if dict(value_counts.dtypes)["value"] in ("tinyint", "smallint", "int", "bigint"):
        cast_type, division_op = "decimal(20)", "div"
    else:
        cast_type, division_op = "double", "/"
    span = f"(CAST(high AS {cast_type}) - low)"
    raw_index = (
        f"floor((CAST(value AS {cast_type}) - low) * {bins} {division_op} {span})"
    )
    bin_index = F.expr(
        f"CAST(IF(low = high, {bins // 2}, least({raw_index}, {bins - 1})) AS int)"
    )

    # `ranges` is safe to broadcast: it has one row per column and class.
    bin_counts = (
        value_counts.join(F.broadcast(ranges), keys)
        .groupBy(*keys, bin_index.alias("bin"))
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    start = F.expr("CAST(low AS double) - IF(low = high, 0.5D, 0D)")
    width = F.expr(f"IF(low = high, 1D, CAST({span} AS double))")
    return (
        ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .join(bin_counts, [*keys, "bin"], "left")
        .select(
            *keys,
            "bin",
            (start + F.col("bin") * width / bins).alias("bin_low"),
            (start + (F.col("bin") + 1) * width / bins).alias("bin_high"),
            F.zeroifnull("n_rows").alias("n_rows"),
        )
    )
