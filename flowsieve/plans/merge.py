"""A store of prepared training records that supports incremental upserts of labelled flows."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import column, as_struct, quoted
from flowsieve.operators.cleaning import clean
from flowsieve.operators.joins import wide_key_join
from flowsieve.operators.twins import (
    deduplicate_and_mark_overlap,
    prefilter_for_batch,
    drop_marked_overlap,
)
from flowsieve.roles import RAW_FLOWS, ColumnRoles
from flowsieve.sources.change_log import ChangeLog
from flowsieve.sources.scratch import checkpoint


@dataclass(frozen=True)
class TrainingStore:
    """Cleaned, deduplicated records with their source flow counts, excluding holdout overlap.

    A merge writes only the changed records and the ids of the ingested flows. Both are committed
    atomically, so an interrupted or retried merge never counts a flow twice.
    """

    spark: SparkSession
    root: str
    roles: ColumnRoles = RAW_FLOWS

    def create(self, train: DataFrame, holdout: DataFrame) -> None:
        """Initialize the store from raw training flows, unless it already exists."""
        if self._log.has(0):
            return
        roles = self.roles
        row_id = column(self.roles.row_id)
        train = roles.admit(train)
        holdout = roles.admit(holdout)
        records = drop_marked_overlap(
            deduplicate_and_mark_overlap(
                clean(train, roles), clean(holdout, roles), roles
            )
        )
        initial_records = records.withColumnRenamed(
            "copies", "train_copies"
        ).withColumns(
            {
                "feed_copies": F.lit(0).cast("long"),
                "origin": F.lit("train"),
                "entered_as": row_id,
            }
        )
        self._log.commit(
            0, records=initial_records, merged=train.select(row_id).filter(F.lit(False))
        )

    def merge(self, feed: DataFrame, holdout: DataFrame) -> None:
        """Upsert unmerged, labelled raw flows, incrementing counts or inserting new records."""
        roles = self.roles
        feed = roles.admit(feed)
        holdout = roles.admit(holdout)
        new_flows = checkpoint(clean(self._unmerged(feed), roles))
        stored = self._log.read("records")
        holdout, existing = prefilter_for_batch(
            new_flows, roles, clean(holdout, roles), stored
        )
        incoming = drop_marked_overlap(
            deduplicate_and_mark_overlap(new_flows, holdout, roles)
        )
        self._log.commit(
            self._log.n_commits(),
            records=self._upserts(incoming, existing),
            merged=new_flows.select(column(roles.row_id)),
        )

    def records(self) -> DataFrame:
        """Return records with `origin`, lowest id in that origin, `train_copies` and `feed_copies`."""
        return self._log.read("records").drop("entered_as")

    def compact(self) -> None:
        """Compact the change log to speed up reads and merges."""
        self._log.compact("records", "merged")

    @cached_property
    def _log(self) -> ChangeLog:
        # A later merge may lower a record's id, so its id at insertion is used as the stable key.
        return ChangeLog(self.spark, self.root, {"records": ["origin", "entered_as"]})

    def _unmerged(self, feed: DataFrame) -> DataFrame:
        row_id = column(self.roles.row_id)
        labelled = feed.filter(column(self.roles.target).isNotNull()).drop(
            *self.roles.ignored
        )
        # Ids are sequential, so a range predicate lets Parquet skip most earlier merges.
        min_id, max_id = labelled.agg(F.min(row_id), F.max(row_id)).first()
        merged_ids = self._log.read("merged").filter(
            row_id.between(F.lit(min_id), F.lit(max_id))
        )
        return labelled.distinct().join(merged_ids, self.roles.row_id, "left_anti")

    def _upserts(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        row_id = column(self.roles.row_id)
        new_id = F.col("new_id")
        join_key = as_struct(self.roles.record(incoming)).alias("record")
        meta_cols = ["origin", "entered_as", "train_copies", "feed_copies"]
        min_id = F.when(F.col("origin") == "train", row_id).otherwise(
            F.least(row_id, new_id)
        )
        incoming = incoming.select(join_key, row_id.alias("new_id"), "copies")
        return (
            wide_key_join(
                incoming,
                existing.select(join_key, row_id, *meta_cols),
                "record",
                "left",
            )
            .select(
                min_id.alias(self.roles.row_id),
                "record.*",
                F.zeroifnull("train_copies").alias("train_copies"),
                (F.zeroifnull("feed_copies") + F.col("copies")).alias("feed_copies"),
                F.coalesce("origin", F.lit("feed")).alias("origin"),
                F.coalesce("entered_as", new_id).alias("entered_as"),
            )
            .selectExpr(*map(quoted, existing.columns))
        )
