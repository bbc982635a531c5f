"""Streaming ingestion of CSV deliveries, including revisions, into a raw flow table."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.operators.file_checks import FLOW_HEADER, inspect_contents, is_valid
from flowsieve.operators.joins import balanced_join, broadcast_if_small
from flowsieve.roles import RAW_FLOWS
from flowsieve.schemas import RAW_FLOW_SCHEMA
from flowsieve.sources.change_log import ChangeLog
from flowsieve.sources.csv_lines import explode_lines
from flowsieve.sources.csv_rows import loaded_rows, parse_lines, rejected_lines
from flowsieve.sources.scratch import checkpoint, passing_checkpoints, staged_table
from flowsieve.streaming.jobs import StreamJob


@dataclass(frozen=True)
class DeliveredFlows:
    """A table of the rows from the latest valid delivery of each expected file.

    Writes are append-only and each file's current delivery is resolved on read. Regardless of
    arrival order, a revision supersedes its predecessor and an older delivery has no effect.
    Superseded rows are permanently deleted during log compaction.
    """

    spark: SparkSession
    root: str

    def follow(self, deliveries: DataFrame, expected_files: DataFrame) -> StreamJob:
        """Build a job that validates and loads a stream of deliveries."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self._log.has(batch_id):
                with passing_checkpoints():
                    self._take_in(batch_df, expected_files, batch_id)

        writer = deliveries.select("delivery_id", "file_name", "content").writeStream
        return StreamJob(
            self.spark, self.root, writer.foreachBatch(write_batch), self.rows
        )

    def files(self) -> DataFrame:
        """Return each file's `src` and latest accepted `delivery_id`."""
        accepted_df = self._log.read("verdicts").filter(F.col("reason").isNull())
        return accepted_df.groupBy("file_name", "src").agg(
            F.max("delivery_id").alias("delivery_id")
        )

    def rows(self) -> DataFrame:
        """Return the current flows with their `file_name`, `src` and `delivery_id`."""
        return self._with_files(self._log.read("flows"))

    def rejected_deliveries(self) -> DataFrame:
        """Return the rejected deliveries, each with its `reason`."""
        return self._log.read("verdicts").filter(F.col("reason").isNotNull())

    def rejected_lines(self) -> DataFrame:
        """Return the rejected lines of accepted deliveries, each with its `reason`."""
        return self._log.read("rejected_lines")

    @cached_property
    def _log(self) -> ChangeLog:
        return ChangeLog(
            self.spark, self.root, keys={}, still_needed={"flows": self._unrevised}
        )

    def _with_files(self, flows: DataFrame) -> DataFrame:
        return balanced_join(
            flows, checkpoint(self.files()), "delivery_id", [RAW_FLOWS.row_id]
        )

    def _unrevised(self, flows: DataFrame) -> DataFrame:
        return self._with_files(flows).select(*flows.columns)

    def _take_in(
        self, batch_df: DataFrame, expected_files: DataFrame, batch_id: int
    ) -> None:
        rejection_reason = (
            F.when(F.col("src").isNull(), "unexpected")
            .when(F.col("sha256").isNull(), "no content")
            .when(F.col("sound_rows").isNull(), "header")
            .when(~is_valid(), "row count")
        )
        inspected_df = checkpoint(
            inspect_contents(batch_df, FLOW_HEADER).drop("content")
        )
        validation_df = balanced_join(
            inspected_df, expected_files, "file_name", ["delivery_id"], "left"
        ).select(
            "delivery_id",
            "file_name",
            "src",
            "sha256",
            rejection_reason.alias("reason"),
        )
        accepted_ids = checkpoint(
            validation_df.filter(F.col("reason").isNull()).select("delivery_id")
        )
        accepted_df = batch_df.join(
            broadcast_if_small(accepted_ids), "delivery_id", "left_semi"
        )
        lines = explode_lines(accepted_df.drop("file_name"))
        with staged_table(
            parse_lines(lines, RAW_FLOW_SCHEMA, RAW_FLOWS), "parsed"
        ) as parsed_df:
            self._log.commit(
                batch_id,
                verdicts=validation_df,
                flows=loaded_rows(parsed_df),
                rejected_lines=rejected_lines(parsed_df),
            )
