"""Materialize a long job's intermediate results in shared storage and clean up temporary files."""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from flowsieve.session import setting
from flowsieve.sources.scratch import checkpoint, scratch_path, staged_table
from flowsieve.sources.tables import write_table

# Makes Spark delete a step's shuffle files once it is materialized instead of waiting for GC.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Steps(ExitStack):
    """Context manager that stages intermediate tables as Parquet and deletes them on exit."""

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Eagerly write `df` to a staging table and return a DataFrame that reads from it."""
        with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
            return self.enter_context(staged_table(df, label))


def materialize_result(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` so that it outlives the `Steps` context it was derived from."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return checkpoint(df)


def materialize_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet. Unlike a checkpoint, this runs a costly final stage only once."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return write_table(df, scratch_path(df.sparkSession, label))
