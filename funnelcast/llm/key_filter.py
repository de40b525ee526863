"""Rows with or without given keys, found without a shuffle of all rows.

A join of whole texts with a list of keys shuffles every text once the list is
too long to broadcast. The keys are therefore first hashed into a bitmap of fixed
size, which is broadcast however many keys there are. A row whose bit is not set
has none of the keys; only the others have to be looked at closely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.ordering import stored

#: Bits of the bitmap, in words of 64. With four million keys, one row in nine without a key passes.
BITS = 1 << 25


def _place(on: list[str]) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c).cast("string") for c in on]), F.lit(BITS)).cast("int")


def _bitmap(keys: DataFrame, on: list[str]) -> DataFrame:
    place = _place(on)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place % 64)
    return stored(keys.groupBy(F.floor(place / 64).alias("_word")).agg(F.bit_or(bit).alias("_bits")), "key-bitmap")


def _marked(rows: DataFrame, bitmap: DataFrame, on: list[str], how: str) -> DataFrame:
    place = _place(on)
    is_set = F.getbit("_bits", place % 64) == 1
    return rows.join(F.broadcast(bitmap), (F.floor(place / 64) == F.col("_word")) & is_set, how)


def likely_with(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """All ``rows`` whose columns ``on`` equal a row of ``keys``, and few others; for use before a join."""
    return _marked(rows, _bitmap(keys, on), on, "left_semi")


def without(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` whose columns ``on`` equal no row of ``keys``; nulls equal each other."""
    bitmap = _bitmap(keys, on)
    named = keys.select(*[F.col(c).alias(f"_key_{c}") for c in on])
    same = F.lit(True)
    for c in on:
        same = same & F.col(c).eqNullSafe(F.col(f"_key_{c}"))
    return _marked(rows, bitmap, on, "left_anti").union(
        _marked(rows, bitmap, on, "left_semi").join(named, same, "left_anti"))
