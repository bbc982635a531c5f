"""An as-of join that handles key skew on either side."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import as_struct
from flowsieve.llm.steps import materialize_result


def as_of_join(left: DataFrame, right: DataFrame, key: str, time_col: str) -> DataFrame:
    """Join each `left` row to the latest `right` row with the same key at or before its timestamp.

    The match is returned in the struct column `latest`, which is null for unmatched rows. Timestamp
    ties resolve to the greatest struct value. Join keys and timestamps must be non-null.

    Both sides are unioned and range-partitioned evenly, so a hot key spans multiple partitions.
    Right rows are forward-filled within each partition, seeded by one row from earlier partitions.
    """
    value_cols = [name for name in right.columns if name not in (key, time_col)]
    right_rows = right.select(
        key, time_col, as_struct([key, time_col, *value_cols]).alias("mark")
    )
    left_rows = left.select(key, time_col, as_struct(left.columns).alias("probe"))
    # The salt sorts right rows first on ties and lets tied left rows span partitions.
    salt = F.when(F.col("mark").isNull(), F.xxhash64("probe"))
    timeline = right_rows.unionByName(left_rows, allowMissingColumns=True).withColumn(
        "spread", salt
    )
    sort_cols = [key, time_col, "spread"]
    # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
    timeline = timeline.repartitionByRange(*sort_cols)
    partitioned = materialize_result(
        timeline.withColumn("block", F.spark_partition_id())
    )

    preceding_window = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = (
        partitioned.groupBy("block")
        .agg(F.max("mark").alias("mark"))
        .select("block", F.max("mark").over(preceding_window).alias("carried"))
    )
    fill_window = (
        Window.partitionBy("block")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    latest = F.coalesce("seen", "carried")
    return (
        partitioned.repartitionById(n_partitions, "block")
        .withColumn("seen", F.last("mark", ignorenulls=True).over(fill_window))
        .filter("probe IS NOT NULL")
        .join(F.broadcast(carryover), "block")
        .select("probe.*", F.when(latest[key] == F.col(key), latest).alias("latest"))
    )
