import mmap
import platform
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from flowsieve.llm.memory import lean_task, limit_arrow_batch_size


def get_rss_megabytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE >> 20


@lean_task
def scaled(batches, factor):
    for batch in batches:
        yield pc.multiply_checked(batch, factor)


def test_lean_task_forwards_batches_and_arguments():
    results = list(scaled([pa.array([1, None]), pa.array([3])], factor=2))
    assert [batch.to_pylist() for batch in results] == [[2, None], [6]]
    assert list(scaled([], factor=2)) == []


def test_restores_memory_pool_when_task_fails_or_closes_early():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(pa.ArrowInvalid):
        list(scaled([pa.array([1 << 62])], factor=4))
    assert pa.default_memory_pool().backend_name == original_backend

    batch_iter = scaled([pa.array([1]), pa.array([2])], factor=2)
    next(batch_iter)
    assert pa.default_memory_pool().backend_name == "system"
    batch_iter.close()
    assert pa.default_memory_pool().backend_name == original_backend


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="measures the GNU C library's heap"
)
def test_releases_freed_memory_to_os():
    numbers = pa.array(np.arange(8192))

    @lean_task
    def allocate_arrays():
        arrays = [pc.add(numbers, n) for n in range(2048)]
        # Retain a few arrays to fragment the heap, so trimming its top is not enough.
        yield get_rss_megabytes(), arrays[255::256]

    [(peak_rss_mb, _)] = allocate_arrays()
    assert get_rss_megabytes() < peak_rss_mb - 100


def test_limits_arrow_batch_size_without_data_loss(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    texts_df = spark.range(0, 40, 1, 1).selectExpr(
        "repeat('x', 500000 + int(id)) AS text"
    )
    with limit_arrow_batch_size(spark):
        sizes = [
            row.size
            for row in texts_df.mapInArrow(measure_batches, "size long").collect()
        ]
    assert sum(sizes) == sum(range(500000, 500040))
    assert max(sizes) < 4 << 20
