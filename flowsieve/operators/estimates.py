"""Approximate statistics with error bounds. Each scans all rows but shuffles only small summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import explode_rows, column, digest, as_struct
from flowsieve.functions.metrics import safe_divide, total
from flowsieve.operators.duplicates import PATTERN, get_record_key
from flowsieve.operators.evaluation import compute_average_precision
from flowsieve.operators.joins import salted_join
from flowsieve.operators.order_statistics import magnitude_bucket
from flowsieve.operators.reshape import numeric_cells, union_with_source
from flowsieve.roles import ColumnRoles
from flowsieve.sources.scratch import checkpoint

# HyperLogLog with 2^15 registers has a standard error of about 0.6%.
_HLL_BITS = 15

# Per-partition sketches are first merged into this many buckets, so no single task merges them all.
_LANES = 256

# Number of score bins per unit of log-odds.
_ODDS_STEPS = 256


def estimate_distinct(
    train: DataFrame, test: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Estimate distinct record and pattern counts for train, test and `both`, each within 3%."""
    sketch_columns = ("records", "patterns")
    sketches = (
        union_with_source(train=train, test=test)
        .withColumn(PATTERN, digest(roles.predictors(train)))
        .groupBy("src", F.spark_partition_id() % _LANES)
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(digest(get_record_key(train, roles)), _HLL_BITS).alias(
                "records"
            ),
            F.hll_sketch_agg(PATTERN, _HLL_BITS).alias("patterns"),
        )
    )

    def summarize(src: str, *sources: str) -> dict:
        in_sources = F.col("src").isin(*sources)
        row = {"src": src, "n_rows": total("n_rows", in_sources)}
        for name in sketch_columns:
            estimate = F.hll_sketch_estimate(
                F.hll_union_agg(F.when(in_sources, F.col(name)))
            )
            row[f"distinct_{name}"] = F.least(estimate, row["n_rows"])
        return row

    rows = [
        summarize("train", "train"),
        summarize("test", "test"),
        summarize("both", "train", "test"),
    ]
    return sketches.select(explode_rows(rows)).withColumn(
        "surplus_share", safe_divide(F.expr("n_rows - distinct_records"), "n_rows")
    )


def estimate_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    min_support: float = 0.015,
    max_error: float = 0.004,
) -> DataFrame:
    """Find values with an estimated frequency of at least `min_support` within a class.

    Counts are accurate to within `max_error`, as a fraction of the rows in the class.
    """
    # A frequent-items sketch of size s has a count error of at most 3.5 / s of its rows.
    sketch_size = int(3.5 / max_error) + 1
    top_k = int(1 / (min_support - max_error)) + 1
    return (
        numeric_cells(df, columns, column(target).alias("label"))
        .groupBy("position", "label", F.spark_partition_id() % _LANES)
        .agg(
            F.count("*").alias("class_rows"),
            # Adding zero normalizes -0.0 to 0.0 so that both count as the same item.
            F.expr(f"approx_top_k_accumulate(value + 0D, {sketch_size})").alias(
                "sketch"
            ),
        )
        .groupBy("position", "label")
        .agg(
            F.sum("class_rows").alias("class_rows"),
            F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        )
        .select("*", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= min_support * F.col("class_rows"))
        )
        .select(
            F.lit(list(columns))[F.col("position")].alias("column_name"),
            "label",
            F.col("item").alias("value"),
            "class_rows",
            F.col("count").alias("n_rows"),
        )
    )


def estimate_average_precision(
    scored: DataFrame, by: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Estimate average precision for scores in [0, 1], guaranteed to be within `max_error`.

    Scores are counted in narrow bins, and the best and worst orderings within the bins bound the
    true PR-AUC. In the rare case that a group's scores are too tightly clustered to meet
    `max_error`, that group falls back to the exact computation.
    """
    bounds = checkpoint(_compute_pr_auc_bounds(scored, by))
    within_tolerance = F.col("highest") - F.col("lowest") <= 2 * max_error
    midpoint = F.expr("least((lowest + highest) / 2, 1D) AS pr_auc")
    estimates = bounds.filter(within_tolerance).select(
        *by, "n_rows", "attacks", midpoint
    )
    if bounds.filter(~within_tolerance).isEmpty():
        return estimates
    fallback_groups = bounds.filter(~within_tolerance).select(
        as_struct(by).alias("group")
    )
    fallback_rows = salted_join(
        scored.withColumn("group", as_struct(by)), fallback_groups, "group", ["score"]
    )
    return estimates.unionByName(compute_average_precision(fallback_rows, by))


def _compute_pr_auc_bounds(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    score = F.col("score")
    attacks = F.col("attacks")
    normal = F.col("normal")
    score_window = Window.partitionBy(*by).orderBy(F.desc("high"))
    bins = (
        scored.groupBy(
            *by, magnitude_bucket(F.try_divide(score, 1 - score), _ODDS_STEPS)
        )
        .agg(
            F.count_if(F.col("label") == 1).alias("attacks"),
            F.count_if(F.col("label") == 0).alias("normal"),
            F.min(score).alias("low"),
            F.max(score).alias("high"),
        )
        .withColumns(
            {
                "tp": F.sum(attacks).over(score_window),
                "fp": F.sum(normal).over(score_window),
            }
        )
    )
    tp, fp = F.col("tp"), F.col("fp")

    def compute_bound(bound_tp: Column, bound_fp: Column) -> Column:
        precision = F.when(F.expr("low = high"), safe_divide(tp, tp + fp))
        precision = precision.otherwise(safe_divide(bound_tp, bound_tp + bound_fp))
        return safe_divide(F.sum(attacks * precision), F.sum(attacks))

    return bins.groupBy(*by).agg(
        total(attacks + normal).alias("n_rows"),
        total(attacks).alias("attacks"),
        compute_bound(tp - attacks + 1, fp).alias("lowest"),
        compute_bound(tp, fp - normal).alias("highest"),
    )
