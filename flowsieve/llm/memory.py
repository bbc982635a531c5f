"""Utilities for limiting Python worker memory usage during and between tasks.

Spark reuses its Python workers. In each one, the Arrow and NumPy allocators would otherwise both
retain their peak allocation, which counts against executor memory in all later stages.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

from flowsieve.session import register_pickle_by_value, setting

register_pickle_by_value(__name__)

_ARROW_BATCH_BYTES = 3 << 20


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to a few megabytes for jobs run within the context.

    Rows are never split. Each batch is buffered several times in transit, always off the JVM heap.
    """
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_ARROW_BATCH_BYTES)
    )


@contextmanager
def lean_heap() -> Iterator[None]:
    """Make Arrow share the system allocator with NumPy, and return free pages to the OS on exit."""
    original_pool = pa.default_memory_pool()
    original_pool.release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        _trim_heap()


def lean_task(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Wrap a batch generator to run within `lean_heap` and release free pages after each batch."""

    @wraps(task)
    def wrapper(*args, **kwargs) -> Iterator:
        with lean_heap():
            for batch in task(*args, **kwargs):
                yield batch
                _trim_heap()

    return wrapper


def _trim_heap() -> None:
    """Return free heap pages to the OS. Only glibc needs an explicit call for this."""
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
