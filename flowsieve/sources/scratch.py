"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

What is stored there outlives any executor, so later stages survive the loss of one.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from flowsieve.session import setting
from flowsieve.sources.folders import locate
from flowsieve.sources.tables import write_table

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scoped_checkpoints: ContextVar[list[DataFrame]] = ContextVar("checkpoints")


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the temporary directory for local-mode sessions, deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="flowsieve-", ignore_cleanup_errors=True)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory, and use it as Spark's checkpoint directory if none is set."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if scratch_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        scratch_dir = f"file://{_get_process_temp_dir().name}"
    if checkpoint_dir is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage. Use for results that are reread in full."""
    get_scratch_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (checkpoints := _scoped_checkpoints.get(None)) is not None:
        checkpoints.append(checkpointed_df)
    return checkpointed_df


def checkpoint_by(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint `df` partitioned and sorted by `key`, so joins on it skip that shuffle and sort."""
    # Spark only preserves a checkpoint's partitioning and ordering if its plan did not use AQE.
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return checkpoint(df.repartition(key).sortWithinPartitions(key))


@contextmanager
def passing_checkpoints() -> Iterator[None]:
    """On exit, delete the checkpoints that this thread created inside the context."""
    checkpoints: list[DataFrame] = []
    token = _scoped_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for checkpointed_df in checkpoints:
            checkpoint_path = (
                checkpointed_df._jdf.queryExecution()
                .analyzed()
                .rdd()
                .getCheckpointFile()
                .get()
            )
            filesystem, hadoop_path = locate(
                checkpointed_df.sparkSession, checkpoint_path
            )
            filesystem.delete(hadoop_path, True)


@contextmanager
def staged_table(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Stage `df` as Parquet until exit. Use for wide results that benefit from column pruning."""
    spark = df.sparkSession
    staging_path = scratch_path(spark, purpose)
    try:
        yield write_table(df, staging_path)
    finally:
        filesystem, hadoop_path = locate(spark, staging_path)
        filesystem.delete(hadoop_path, True)
