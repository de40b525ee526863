"""Bootstrap confidence intervals for the end-to-end gap of divergent segments.

Poisson bootstrap: in replicate b every user gets an independent weight
drawn from Poisson(1), which approximates resampling users with
replacement and needs no coordination between tasks. The weight is the
inverse Poisson(1) CDF of a uniform hashed from (seed, user, b), so a user
has the same weight in every segment of a replicate and the replicates do
not depend on partitioning. A weight is drawn once for each user and
replicate. It is added up over users that lie in the same divergent segments,
and these few sums make up the counts of every segment and of the population.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.seeded import uniform
from funnelcast.operators import divergence as dv
from funnelcast.operators import funnel as fn
from funnelcast.operators.segments import SegmentScan

DEFAULT_REPLICATES = 200
DEFAULT_LEVEL = 0.95


def _poisson_one_cdf(max_k: int = 16) -> list[float]:
    """P(X <= k) for X ~ Poisson(1), k = 0..max_k (the tail beyond is below 1e-14)."""
    out, total = [], 0.0
    for k in range(max_k + 1):
        total += math.exp(-1.0) / math.factorial(k)
        out.append(total)
    return out


def poisson_one(u: Column) -> Column:
    """Inverse Poisson(1) CDF of a uniform in [0, 1)."""
    cdf = _poisson_one_cdf()
    expr = F.when(u < F.lit(cdf[0]), F.lit(0))
    for k, c in enumerate(cdf[1:], start=1):
        expr = expr.when(u < F.lit(c), F.lit(k))
    return expr.otherwise(F.lit(len(cdf)))


def bootstrap_delta_intervals(scan: SegmentScan, replicates: int = DEFAULT_REPLICATES, seed: int = 42,
                              level: float = DEFAULT_LEVEL) -> DataFrame:
    """Per divergent segment: the observed gap, bootstrap standard error and percentile interval."""
    scan.materialize(facts=True)
    spec = scan.spec
    keys = dv.divergent_segments(scan).select(
        "segment_column", "segment_value", "rank", "end_to_end_delta_pp").checkpoint(eager=True)
    r0, rl = F.col(fn.flag(0)), F.col(fn.flag(spec.n_steps - 1))
    # Users at neither step add nothing to any count.
    users = scan.facts.where(r0 | rl)
    ranks = [f"__s{i}" for i in range(len(scan.attributes))]
    for rank, a in zip(ranks, scan.attributes):
        # A segment has at least the minimum size of users, so the table of divergent ones stays small.
        segments = keys.where(F.col("segment_column") == F.lit(a)).select(
            F.col("segment_value").alias(f"{rank}_value"), F.col("rank").alias(rank))
        users = users.join(F.broadcast(segments), F.col(a).cast("string") == F.col(f"{rank}_value"), "left")
    numbers = F.array(*[F.struct(F.lit(r).alias("replicate"), F.lit(f":{r}").alias("__suffix")) for r in range(int(replicates))])
    drawn = users.select(*ranks, spec.user_col, r0.alias("__f"), rl.alias("__l"), F.inline(numbers)).withColumn(
        "__u", uniform(seed, F.concat(F.col(spec.user_col).cast("string"), F.col("__suffix")), "bootstrap"))
    together = drawn.withColumn("__w", poisson_one(F.col("__u"))).groupBy(*ranks, "__f", "__l", "replicate").agg(
        F.sum("__w").alias("__w"))
    # Ranks begin at 1; 0 stands for the population.
    weighted = together.select("replicate", "__f", "__l", "__w", F.explode(F.array(F.lit(0), *ranks)).alias("rank")).where(
        F.col("rank").isNotNull()).groupBy("rank", "replicate").agg(
        F.sum(F.when(F.col("__f"), F.col("__w")).otherwise(0)).alias("__n"),
        F.sum(F.when(F.col("__l"), F.col("__w")).otherwise(0)).alias("__x")).select(
        "rank", "replicate", F.try_divide(F.col("__x").cast("double"), F.col("__n").cast("double")).alias("__rate"),
    ).checkpoint(eager=True)
    population = weighted.where(F.col("rank") == 0).select("replicate", F.col("__rate").alias("__overall"))
    deltas = weighted.where(F.col("rank") > 0).join(population, "replicate").withColumn(
        "__delta", F.col("__rate") - F.col("__overall"))
    tail = (1.0 - float(level)) / 2.0
    summary = deltas.groupBy("rank").agg(
        F.count("__delta").alias("replicates"),
        F.stddev_samp("__delta").alias("std_error"),
        F.percentile("__delta", [tail, 1.0 - tail]).alias("__ci"),
    )
    return keys.join(summary, "rank", "left").select(
        "rank", "segment_column", "segment_value", "end_to_end_delta_pp", "std_error",
        F.col("__ci")[0].alias("ci_low"), F.col("__ci")[1].alias("ci_high"),
        F.coalesce("replicates", F.lit(0)).cast("bigint").alias("replicates"))

