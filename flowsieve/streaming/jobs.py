"""Read tables as streams and write streams to tables with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from flowsieve.sources.change_log import ChangeLog
from flowsieve.sources.folders import is_file
from flowsieve.sources.scratch import checkpoint, passing_checkpoints

# Approximate input size per micro-batch when processing a backlog.
_BATCH_BYTES = 64 << 30

# Arbitrarily late rows are accepted, so state cannot expire. Keep it on disk, not on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()

# A final transform that runs on the materialized micro-batch, so it can detect hot keys.
BatchTransform = Callable[[DataFrame], DataFrame]


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single Parquet file, as a stream."""
    if is_file(spark, path):
        # The file source only accepts directories and globs; braces turn the name into a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", _BATCH_BYTES).parquet(path)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its output table.

    The checkpoint is stored with the table in `out_dir`, so the job resumes after any restart.
    """

    spark: SparkSession
    out_dir: str
    writer: DataStreamWriter
    table: Callable[[], DataFrame]

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query in the background with a trigger such as `processingTime="1 minute"`."""
        writer = self.writer.option("checkpointLocation", f"{self.out_dir}/_progress")
        with _query_start_lock, _use_state_store_defaults(self.spark):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.table()


def append_to_table(
    df: DataFrame, out_dir: str, transform: BatchTransform | None = None
) -> StreamJob:
    """Append each micro-batch to a table, after applying the optional `transform`."""
    return _write_to_change_log(
        df, "append", ChangeLog(df.sparkSession, out_dir, {}), transform
    )


def upsert_into_table(
    aggregates: DataFrame,
    out_dir: str,
    key_columns: Sequence[str],
    transform: BatchTransform | None = None,
) -> StreamJob:
    """Upsert the groups updated by each micro-batch, after applying the optional `transform`."""
    log = ChangeLog(aggregates.sparkSession, out_dir, {"rows": key_columns})
    return _write_to_change_log(aggregates, "update", log, transform)


def _write_to_change_log(
    df: DataFrame, mode: str, log: ChangeLog, transform: BatchTransform | None
) -> StreamJob:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if log.has(batch_id):
            # Already committed before a restart, but it must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with passing_checkpoints():
            log.commit(
                batch_id,
                rows=transform(checkpoint(batch_df)) if transform else batch_df,
            )

    writer = df.writeStream.outputMode(mode).foreachBatch(write_batch)
    return StreamJob(log.spark, log.root, writer, lambda: log.read("rows"))


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
