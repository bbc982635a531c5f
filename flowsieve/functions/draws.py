"""Deterministic pseudo-random values derived from a row's key.

Unlike `rand`, results are stable across row ordering, partitioning and task retries. Each `purpose`
gets an independent stream, so the validation split is uncorrelated with random attack predictions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(key: Column, seed: int, purpose: str) -> Column:
    """Return 64 pseudo-random bits. Distinct integer keys never collide."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), key)


def random_fraction(key: Column, seed: int, purpose: str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(random_bits(key, seed, purpose), 11) / float(1 << 53)
