"""Skew-resistant joins for data where one key holds a large share of the rows."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from flowsieve.functions.columns import column, as_struct
from flowsieve.functions.metrics import total
from flowsieve.sources.scratch import checkpoint_by

BROADCAST_BYTES = 32 << 20

_FIELD_BYTES = 16
_SALTS_PER_TASK = 4
_SAMPLES_PER_SALT = 256
_STREAM_SALT_COUNT = 16
_DIGEST, _SALT = "_key_digest", "_key_salt"


def estimate_row_bytes(table: DataFrame) -> Column:
    """Return an upper bound on the in-memory size of each row. Requires a flat schema."""
    row_bytes = F.lit(_FIELD_BYTES * len(table.columns)).cast("long")
    for field in table.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot bound the size of nested column {field.name}")
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(column(field.name)), F.lit(0))
    return row_bytes


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the table's estimated size is within the broadcast threshold.

    This scans the table, so it should be materialized or cheap to compute.
    """
    return table.agg(total(estimate_row_bytes(table))).first()[0] <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough. Intended for joins without hot keys."""
    return F.broadcast(table) if fits_broadcast(table) else table


def balanced_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join that broadcasts `table` if it is small and salts the key otherwise."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, how)
    return salted_join(rows, table, key, spread_by, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join that salts hot keys to distribute their rows across several tasks.

    The `spread_by` columns must vary within a hot key (e.g. a row id). Only the rows of `table`
    with a hot key are replicated. A stream cannot be sampled up front, so all its keys are salted.
    """
    rows = _add_key_digest(rows, key)
    table = _add_key_digest(table, key)
    n_salts = (
        F.lit(_STREAM_SALT_COUNT)
        if rows.isStreaming
        else _get_salt_count(_find_hot_keys(rows))
    )
    # A nullable salt would make Spark add a filter that computes the key a second time.
    rows = rows.withColumn(
        _SALT, F.zeroifnull(F.pmod(F.xxhash64(as_struct(spread_by)), n_salts))
    )
    table = table.withColumn(_SALT, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return _join_on_shuffle_key(rows, table, key, [_DIGEST, _SALT], how)


def wide_key_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join on a wide struct key. Intended for inputs without hot keys."""
    return _join_on_shuffle_key(
        _add_key_digest(rows, key), _add_key_digest(table, key), key, [_DIGEST], how
    )


def materialize_for_joins(table: DataFrame, key: str) -> DataFrame:
    """Checkpoint the table by key digest for reuse as the right side of `wide_key_join`."""
    return checkpoint_by(_add_key_digest(table, key), _DIGEST)


def _add_key_digest(df: DataFrame, key: str) -> DataFrame:
    return (
        df if _DIGEST in df.columns else df.withColumn(_DIGEST, F.xxhash64(column(key)))
    )


def _join_on_shuffle_key(
    rows: DataFrame, table: DataFrame, key: str, shuffle_keys: list[str], how: str
) -> DataFrame:
    """Join on the full `key` while shuffling and sorting only by the compact `shuffle_keys`."""
    right_names = {name: f"_their_{name}" for name in [key, *shuffle_keys]}
    # Use `between` because Spark would add an equality condition to the sort keys.
    keys_match = column(key).between(column(right_names[key]), column(right_names[key]))
    conditions = [
        *(column(name) == column(right_names[name]) for name in shuffle_keys),
        keys_match,
    ]
    joined = rows.join(table.withColumnsRenamed(right_names), conditions, how)
    return joined.drop(*shuffle_keys, *right_names.values())


def _get_salt_count(hot_keys: Mapping[int, int]) -> Column:
    """Return each row's salt count, rounded up to a power of two to limit the CASE branches."""
    digests_by_count = defaultdict(list)
    for digest, n_salts in hot_keys.items():
        digests_by_count[1 << (n_salts - 1).bit_length()].append(f"{digest}L")
    cases = "".join(
        f"WHEN {_DIGEST} IN ({', '.join(keys)}) THEN {n} "
        for n, keys in digests_by_count.items()
    )
    return F.expr(f"CASE {cases} ELSE 1 END" if cases else "1")


def _find_hot_keys(rows: DataFrame) -> dict[int, int]:
    """Map each hot key's digest to a salt count, targeting at most a quarter of a task per salt.

    There can be only about four hot keys per shuffle partition. As in Spark's range partitioning,
    the sample size scales with the partition count. Sampling affects load balance, never results.
    """
    total_salts = _SALTS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_salt = max(rows.count() / total_salts, 1.0)
    fraction = min(_SAMPLES_PER_SALT / rows_per_salt, 1.0)
    n_salts = F.ceil(F.count("*") / (fraction * rows_per_salt)).alias("ways")
    return dict(
        rows.sample(fraction, seed=0)
        .groupBy(_DIGEST)
        .agg(n_salts)
        .filter("ways > 1")
        .collect()
    )
