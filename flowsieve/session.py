"""Spark session setup, configuration and parallelism helpers."""

import sys
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.app.name": "flowsieve",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Whole-stage codegen over 40+ columns can exceed the JVM's method size limit for JIT compilation.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single job generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the call site of every Column costs more than query planning on these wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20

# Original value and reference count for each active config override.
_conf_overrides: dict[tuple[SparkSession, str], tuple[str, int]] = {}
_conf_lock = threading.Lock()


def start_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for wide tables. The library also works with any other session."""
    return SparkSession.builder.config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    ).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark SQL config value, restoring it when the last thread exits the context."""
    with _conf_lock:
        original_value, ref_count = _conf_overrides.get(
            (spark, name), (spark.conf.get(name), 0)
        )
        _conf_overrides[spark, name] = original_value, ref_count + 1
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_lock:
            if ref_count := _conf_overrides.pop((spark, name))[1] - 1:
                _conf_overrides[spark, name] = original_value, ref_count
            else:
                spark.conf.set(name, original_value)


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_input_bytes(df: DataFrame) -> int:
    """Return the total input size from the plan's leaf statistics, without triggering a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` if the input is too small to produce one file split per core.

    Use before expensive per-row work. Larger inputs are returned unchanged to avoid a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if get_input_bytes(df) < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
