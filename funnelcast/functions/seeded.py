"""Seeded random draws that depend only on (seed, key, purpose).

``rand(seed)`` depends on how rows are partitioned, so generated data would
change with the cluster layout. Hashing the seed, the row key and a purpose
label instead gives the same draw for a key under any partitioning, order or
repetition of the input, and independent draws for different purposes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def uniform(seed: int, key, purpose: str) -> Column:
    """A uniform double in [0, 1) from 53 bits of xxhash64(seed, key, purpose)."""
    key_col = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(int(seed)), key_col.cast("string"), F.lit(purpose))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def uniform_int(seed: int, key, purpose: str, low: int, high: int) -> Column:
    """A uniform integer in [low, high], both inclusive."""
    span = high - low + 1
    return (F.lit(low) + F.floor(uniform(seed, key, purpose) * F.lit(span))).cast("int")


def bernoulli(seed: int, key, purpose: str, probability) -> Column:
    """True with the given probability."""
    p = probability if isinstance(probability, Column) else F.lit(float(probability))
    return uniform(seed, key, purpose) < p


def weighted_choice(seed: int, key, purpose: str, values: Sequence[str], weights: Sequence[float]) -> Column:
    """One of ``values`` drawn with the given weights (normalized to sum 1)."""
    total = float(sum(weights))
    u = uniform(seed, key, purpose)
    expr = None
    cumulative = 0.0
    for value, weight in zip(values[:-1], weights[:-1]):
        cumulative += weight / total
        branch = (u < F.lit(cumulative), F.lit(value))
        expr = F.when(*branch) if expr is None else expr.when(*branch)
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)
