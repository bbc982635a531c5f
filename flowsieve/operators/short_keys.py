"""Compact hash keys that replace columns shuffled only for equality comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import digest, as_struct
from flowsieve.sources.scratch import checkpoint

# About 300 hash collisions are expected by chance among 100 billion distinct rows.
MOST_CLASHES = 10_000

_DIGEST = "_columns_digest"
_VALUES = "_columns_values"


def replace_with_hash_key(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Replace `columns` in both tables with a key that matches if and only if they all match.

    The key is a hash of the columns. The distinct values are shuffled once, eagerly, to detect
    collisions, and rows with a colliding hash keep their original values alongside it. Columns
    whose types differ between the tables would hash differently and are left in place.
    The results are checkpointed so that later passes do not read and hash the columns again.
    """
    common_types = dict(set(train.dtypes) & set(test.dtypes))
    names = [name for name in columns if name in common_types]
    if not names:
        return train, test
    collisions = _find_hash_collisions(train, test, names)
    if len(collisions) > MOST_CLASHES:
        return train, test
    key_cols = {_DIGEST: digest(names)}
    if collisions:
        key_cols[_VALUES] = F.when(digest(names).isin(collisions), as_struct(names))
    train, test = (
        checkpoint(df.withColumns(key_cols).drop(*names)) for df in (train, test)
    )
    return train, test


def _find_hash_collisions(
    train: DataFrame, test: DataFrame, names: Sequence[str]
) -> list[int]:
    """Return up to `MOST_CLASHES + 1` hashes that are shared by distinct values."""
    values = as_struct(names).alias(_VALUES)
    distinct = (
        train.select(values)
        .union(test.select(values))
        .distinct()
        .select(f"{_VALUES}.*")
    )
    collisions = (
        distinct.groupBy(digest(names).alias(_DIGEST)).count().filter("count > 1")
    )
    return [row[_DIGEST] for row in collisions.limit(MOST_CLASHES + 1).collect()]
