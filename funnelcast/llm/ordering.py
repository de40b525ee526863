"""Places of rows in a global order, without sorting or counting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from funnelcast.session import fresh_path

#: The part of ``monotonically_increasing_id`` that counts within a partition.
IN_PARTITION = (1 << 33) - 1


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new folder in the shared work folder and read back, so that no step before is repeated."""
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def numbered(rows: DataFrame, order: list[Column | str], groups: list[str]) -> DataFrame:
    """``rows`` with ``place`` (from 0 in each group, in ``order``) and ``size`` (rows of the group).

    ``order`` has to begin with the columns of ``groups``, which hold no nulls.
    The rows are dealt to ranges of that order, so a group may lie in many
    partitions; each only needs to know how many rows of the group come before.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(ranged.select("*", F.spark_partition_id().alias("_part"),
                                   F.monotonically_increasing_id().bitwiseAND(F.lit(IN_PARTITION)).alias("_at")), "ordered")
    # One row for each partition and each group in it.
    runs = ordered.groupBy(*groups, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    group = W.partitionBy(*groups)
    before = F.sum("_n").over(group.orderBy("_part").rowsBetween(W.unboundedPreceding, -1))
    starts = stored(runs.select(*groups, "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_start"),
                                F.sum("_n").over(group).alias("size")), "order-starts")
    return ordered.join(starts, [*groups, "_part"]).withColumn("place", F.col("_start") + F.col("_at")).drop(
        "_part", "_at", "_start")
