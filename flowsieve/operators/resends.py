"""Deduplicate rows that were delivered more than once."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from flowsieve.session import register_pickle_by_value

register_pickle_by_value(__name__)


def deduplicate_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are identical.

    Spark deduplicates map-side in batch queries but not in streaming ones, where a frequently
    resent row would overload one task. Streams are therefore first deduplicated per Arrow batch.
    """
    if df.isStreaming:
        df = df.mapInArrow(_deduplicate_batches, df.schema)
    return df.dropDuplicates(list(key_columns))


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
