"""Sharding along a Hilbert curve through several metadata dimensions.

Each dimension is cut into equally frequent ranges. The cell that a row falls
into has a place on a Hilbert curve, on which neighbouring places differ in one
dimension by one range. Rows sorted by that place and cut into runs give shards
that each cover a small range of every dimension, so that readers can skip
files by any of them.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from funnelcast.session import fresh_path

#: Ranges per dimension are 2 to this power.
BITS = 4
IN_PARTITION = (1 << 33) - 1


def hilbert_place(cell: tuple[int, ...], bits: int) -> int:
    """The place of a cell on the Hilbert curve through a cube with ``2 ** bits`` cells a side."""
    x = list(cell)
    n = len(x)
    # From the largest half-cube down, undo the exchanges and reflections that the curve makes in it.
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(n):
            if x[i] & bit:
                x[0] ^= below
            else:
                swap = (x[0] ^ x[i]) & below
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = 0
    for level in range(bits - 1, 0, -1):
        if x[-1] >> level & 1:
            flip ^= (1 << level) - 1
    place = 0
    for level in range(bits - 1, -1, -1):
        for value in x:
            place = place << 1 | (value ^ flip) >> level & 1
    return place


def text_cuts(values: DataFrame, name: str, shares: list[float]) -> list[str]:
    """The texts of column ``name`` up to which these shares of all rows lie; a null counts as empty.

    Rows are counted by whole value. The values are sorted over many tasks, each
    of which only needs to know how many rows lie in the tasks before it.
    """
    counts = values.groupBy(F.coalesce(F.col(name), F.lit("")).alias("value")).agg(F.count("*").alias("n"))
    path = fresh_path(values.sparkSession, "value-counts")
    counts.repartitionByRange("value").select("*", F.spark_partition_id().alias("part")).write.parquet(path)
    sorted_counts = values.sparkSession.read.parquet(path)
    # One row per partition.
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = sorted_counts.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("n").over(W.partitionBy()).alias("all"))
    up_to = F.col("start") + F.sum("n").over(W.partitionBy("part").orderBy("value"))
    reached = sorted_counts.join(F.broadcast(starts), "part").select("value", (up_to / F.col("all")).alias("share"))
    cuts = reached.agg(*[F.min(F.when(F.col("share") >= share, F.col("value"))) for share in shares]).first()
    return [cut for cut in cuts if cut is not None]


def curve_places(rows: DataFrame, dimensions: Mapping[str, Column], bits: int = BITS) -> Column:
    """The Hilbert place of each row of ``rows`` by numbers or texts; a null falls into the lowest range."""
    side = 1 << bits
    shares = [i / side for i in range(1, side)]
    values = rows.select(*[column.alias(name) for name, column in dimensions.items()])
    texts = [name for name, kind in values.dtypes if kind == "string"]
    columns = {name: column if name in texts else column.cast("double") for name, column in dimensions.items()}
    numbers = [F.percentile_approx(F.coalesce(F.col(name).cast("double"), F.lit(float("-inf"))), shares, 10_000).alias(name)
               for name in dimensions if name not in texts]
    cuts = values.agg(*numbers).first().asDict() if numbers else {}
    cuts |= {name: text_cuts(values, name, shares) for name in texts}
    cell = F.lit(0)
    for name, column in columns.items():
        above = sum((F.when(column > F.lit(cut), 1).otherwise(0) for cut in cuts[name] or []), F.lit(0))
        cell = cell * side + above
    n = len(dimensions)
    places = [hilbert_place(tuple(i >> bits * (n - 1 - k) & side - 1 for k in range(n)), bits) for i in range(side**n)]
    return F.get(F.from_json(F.lit(json.dumps(places)), "array<int>"), cell)


def hilbert_shards(rows: DataFrame, dimensions: Mapping[str, Column], n_shards: int, tie: list[str]) -> DataFrame:
    """``rows`` with ``curve``, ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shards follow each other on the curve, and their row counts differ by one
    at most, however many rows share a cell. Rows of one cell are ordered by the
    ``tie`` columns, which also spread a frequent cell over tasks. Columns named
    like the three new ones are replaced. An empty table stays empty.
    """
    placed = rows.drop("shard", "slot").withColumn("curve", curve_places(rows, dimensions))
    path = fresh_path(rows.sparkSession, "hilbert-order")
    # The order is written once, so that counts and positions come from the same partitions.
    order = placed.repartitionByRange("curve", *tie).sortWithinPartitions("curve", *tie)
    order.select("*", F.spark_partition_id().alias("_part"),
                 F.monotonically_increasing_id().bitwiseAND(F.lit(IN_PARTITION)).alias("_at")).write.parquet(path)
    ordered = rows.sparkSession.read.parquet(path)
    # One row per partition.
    counts = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
    before = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
                           F.sum("_n").over(W.partitionBy()).alias("_all"))
    rank = F.col("_start") + F.col("_at")
    shard = F.expr(f"(_start + _at) * {n_shards} div _all")
    first = F.expr(f"(shard * _all + {n_shards - 1}) div {n_shards}")
    return (ordered.join(F.broadcast(starts), "_part").withColumn("shard", shard.cast("int"))
            .withColumn("slot", rank - first).drop("_part", "_at", "_start", "_all"))


def write_shards(docs: DataFrame, shards: DataFrame, key: str, path: str) -> None:
    """Write ``docs`` as Parquet with one folder per shard, in the shard's order; ``shards`` gives each ``key`` its place."""
    placed = docs.drop("shard", "slot").join(shards.select(key, "shard", "slot"), key)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
