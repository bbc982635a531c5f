import math
import re
import zlib
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from flowsieve.llm import queries, sharding
from flowsieve.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, read_sample_rows
from tests.support import get_physical_plan


def spark_hash(*values):
    """Compute Spark's xxhash64 over bytes and (integer, byte width) pairs, skipping nulls."""
    state = 42
    for value in values:
        if isinstance(value, tuple):
            value = (
                None
                if value[0] is None
                else value[0].to_bytes(value[1], "little", signed=True)
            )
        state = state if value is None else xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def reference_shard_assignments(rows, n_shards, seed):
    def hash_row(row):
        doc_id = row[0]
        text = None if row[1] is None else row[1].encode()
        return spark_hash((doc_id, 8), (doc_id is None, 4), text, (text is None, 4))

    radix = math.ceil(math.sqrt(len(rows)))
    for row_number, row in enumerate(sorted(rows, key=hash_row)):
        position = None
        while position is None or position >= len(rows):
            left, right = divmod(row_number if position is None else position, radix)
            for feistel_round in range(6):
                left, right = (
                    right,
                    (left + spark_hash((seed, 4), (feistel_round, 4), (right, 8)))
                    % radix,
                )
            position = left * radix + right
        yield *row, row_number, position % n_shards, position // n_shards


def assert_balanced_and_contiguous(rows, n_shards):
    expected = [(n % n_shards, n // n_shards) for n in range(len(rows))]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 1025])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = Permutation(size, seed=7)
    permuted_df = spark.range(size).withColumn("to", permutation.forward(F.col("id")))
    rows = permuted_df.withColumn("back", permutation.backward(F.col("to"))).collect()
    assert sorted(row.to for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permutation_decorrelates_adjacent_rows_in_large_table(spark):
    size = 30_000_000_001
    permuted_rows = (
        spark.range(4000).select(Permutation(size).forward(F.col("id"))).collect()
    )
    positions = np.array([row[0] for row in permuted_rows])
    assert 0 <= positions.min() and positions.max() < size
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.06
    assert min(Counter(positions * 8 // size).values()) > 420


def test_edge_case_row_assignments_are_independent_of_partitioning(spark):
    docs = documents(spark, make_edge_case_rows() + [(n, "same") for n in range(50)])
    sharded_df = assign_shards(docs.withColumn("slot", F.lit("old")), 7)
    assert sorted(sharded_df.columns) == sorted(
        [*docs.columns, "row_number", "shard", "slot"]
    )
    rows = sharded_df.collect()
    assert_balanced_and_contiguous(rows, 7)
    assert sort_rows(row[: len(docs.columns)] for row in rows) == sort_rows(
        docs.collect()
    )

    def collect_assignments(df):
        return sort_rows(df.select("doc_id", "text", "shard", "slot").collect())

    assert collect_assignments(
        assign_shards(docs.coalesce(1), 7)
    ) == collect_assignments(sharded_df)
    assert collect_assignments(assign_shards(docs, 7, seed=1)) != collect_assignments(
        sharded_df
    )


def test_row_numbers_and_slots_match_reference(spark):
    rows = make_edge_case_rows() + [(n % 7 or None, str(n)) for n in range(90)]
    sharded_df = assign_shards(documents(spark, rows), 5, seed=3)
    actual = sharded_df.select(
        "doc_id", "text", "row_number", "shard", "slot"
    ).collect()
    assert sort_rows(actual) == sort_rows(reference_shard_assignments(rows, 5, seed=3))


def test_null_ids_and_duplicate_rows_do_not_skew_partitions(spark):
    sharded_df = assign_shards(
        documents(spark, [(None, str(max(n, 600))) for n in range(900)]), 4
    )
    assert_balanced_and_contiguous(sharded_df.collect(), 4)
    rows = sharded_df.select("slot", F.spark_partition_id().alias("task")).collect()
    assert max(Counter(row.task for row in rows).values()) < 400


def test_written_shards_are_in_slot_order(spark, tmp_path):
    path = write_shards(
        documents(spark, [(n, str(n)) for n in range(41)]), str(tmp_path), 2
    )
    for shard, size in enumerate([21, 20]):
        part_files = sorted(Path(path, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for part_file in part_files
            for slot in pq.read_table(part_file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_sample_documents(spark, sample_dir, monkeypatch):
    number_documents_spy = Mock(wraps=sharding.number_documents)
    monkeypatch.setattr(sharding, "number_documents", number_documents_spy)
    assignments_df = queries.shard_assignments(spark, sample_dir)
    assert not re.search("Python|Arrow", get_physical_plan(assignments_df))
    assert "text" not in number_documents_spy.call_args.args[0].columns
    rows = assignments_df.collect()
    assert_balanced_and_contiguous(rows, 16)
    encoded = [(doc_id, text.encode()) for doc_id, text in read_sample_rows(sample_dir)]
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded]
    assert sort_rows(row[:3] for row in rows) == sort_rows(expected)
