"""Further segment analyses built on the per-user facts table.

Crossed attribute pairs, a two-proportion z-test per segment, drill-down
into divergent segments, the divergence scan inside weekly entry cohorts,
and a sketch-based segment size screen. All start from ``user_facts`` (one
row per user: step flags and first-touch attributes) and aggregate by
segment, so the only shuffle of raw events is the one by user.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from funnelcast.functions.rates import direction, ratio_or_null, ratio_or_zero
from funnelcast.functions.times import event_time_of, utc_week_start
from funnelcast.operators import funnel as fn
from funnelcast.operators.segments import OVERALL_INDEX, SEGMENT_KEYS, segment_memberships, user_facts
from funnelcast.spec import FunnelSpec

SEP = "\u0001"


def _first_last(spec: FunnelSpec) -> tuple[Column, Column]:
    return F.col(fn.flag(0)), F.col(fn.flag(spec.n_steps - 1))


def approx_segment_sizes(events: DataFrame, spec: FunnelSpec, attributes: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Approximate first-step users per first-touch segment (HyperLogLog++ per segment).

    A segment appears exactly when it has at least one first-step user.
    """
    facts = user_facts(events, spec, attributes)
    members = segment_memberships(facts, spec, attributes, include_overall=False)
    r0 = F.col(fn.flag(0))
    return (
        members.groupBy(*SEGMENT_KEYS)
        .agg(F.bool_or(r0).alias("__any"),
             F.approx_count_distinct(F.when(r0, F.col(spec.user_col)), rsd).alias("approx_n"))
        .where(F.col("__any"))
        .select("segment_column", "segment_value", F.col("approx_n").cast("bigint").alias("approx_n"))
    )


def _overall_totals(facts: DataFrame, spec: FunnelSpec) -> DataFrame:
    r0, rl = _first_last(spec)
    return facts.agg(
        fn.guard_total(F.count_if(r0), spec).cast("bigint").alias("__n_all"),
        F.count_if(rl).alias("__last_all"),
        F.count_if(r0 & rl).alias("__x_all"),
    ).withColumn("overall_end_to_end", ratio_or_zero("__last_all", "__n_all"))


def segment_pair_deltas(events: DataFrame, spec: FunnelSpec, attributes: Sequence[str], min_size: int) -> DataFrame:
    """End-to-end conversion of crossed segments of every attribute pair, against the population.

    Each user contributes one row per attribute pair plus one population
    row; one aggregation counts both, and a window over the gated pairs
    attaches the population rate.
    """
    facts = user_facts(events, spec, attributes)
    pairs = list(itertools.combinations(range(len(attributes)), 2))
    if not pairs:
        return events.sparkSession.createDataFrame(
            [], "attribute_a string, value_a string, attribute_b string, value_b string, segment_n bigint, "
                "segment_end_to_end double, delta double")
    r0, rl = _first_last(spec)
    none = F.lit(None).cast("string")
    entries = [F.struct(F.lit(True).alias("__all"), none.alias("attribute_a"), none.alias("value_a"),
                        none.alias("attribute_b"), none.alias("value_b"))]
    entries += [
        F.struct(F.lit(False).alias("__all"),
                 F.lit(attributes[a]).alias("attribute_a"), F.col(attributes[a]).cast("string").alias("value_a"),
                 F.lit(attributes[b]).alias("attribute_b"), F.col(attributes[b]).cast("string").alias("value_b"))
        for a, b in pairs
    ]
    exploded = facts.select(r0.alias("__f"), rl.alias("__l"), F.inline(F.array(*entries))).where(
        F.col("__all") | (F.col("value_a").isNotNull() & F.col("value_b").isNotNull()))
    counts = exploded.groupBy("__all", "attribute_a", "value_a", "attribute_b", "value_b").agg(
        F.count_if("__f").alias("segment_n"), F.count_if("__l").alias("__last"))
    rows = counts.where(F.col("__all") | (F.col("segment_n") >= F.lit(max(int(min_size), 1))))
    rate = ratio_or_zero("__last", "segment_n")
    whole = Window.partitionBy()
    population = F.max(F.when(F.col("__all"), rate)).over(whole)
    with_population = rows.select("*", rate.alias("segment_end_to_end"), population.alias("__overall"))
    return with_population.where(~F.col("__all")).select(
        "attribute_a", "value_a", "attribute_b", "value_b", "segment_n", "segment_end_to_end",
        (F.col("segment_end_to_end") - F.col("__overall")).alias("delta"))


@pandas_udf(DoubleType())
def two_sided_normal_p(z: pd.Series) -> pd.Series:
    """Two-sided p-value of a standard normal statistic: erfc(|z| / sqrt(2))."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2.0)) if v is not None and not pd.isna(v) else None)


def segment_significance_ztest(events: DataFrame, spec: FunnelSpec, attributes: Sequence[str],
                               min_size: int, alpha: float = 0.05) -> DataFrame:
    """Two-proportion z-test of each gated segment against everyone else, Bonferroni-corrected.

    x counts first-step users who also have a last-step row. The population
    row comes from the same aggregation (attribute index -1) and is attached
    with a window over the gated rows. The normal tail probability runs in a
    vectorized pandas function over the gated segments only (one row each),
    since Spark has no built-in normal CDF.
    """
    facts = user_facts(events, spec, attributes)
    r0, rl = _first_last(spec)
    members = segment_memberships(facts, spec, attributes)
    counts = members.groupBy(*SEGMENT_KEYS).agg(F.count_if(r0).alias("n1"), F.count_if(r0 & rl).alias("x1"))
    is_all = F.col("__attr_index") == F.lit(OVERALL_INDEX)
    rows = counts.where(is_all | (F.col("n1") >= F.lit(max(int(min_size), 1))))
    whole = Window.partitionBy()
    t = rows.select(
        "*",
        fn.guard_total(F.max(F.when(is_all, F.col("n1"))).over(whole), spec).alias("__n_all"),
        F.max(F.when(is_all, F.col("x1"))).over(whole).alias("__x_all"),
        F.count(F.when(~is_all, F.lit(1))).over(whole).alias("__m"),
    ).where(~is_all).select(
        "segment_column", "segment_value", "n1", "x1",
        (F.col("__n_all") - F.col("n1")).alias("n2"), (F.col("__x_all") - F.col("x1")).alias("x2"), "__m")
    pooled = ratio_or_null(F.col("x1") + F.col("x2"), F.col("n1") + F.col("n2"))
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / F.col("n1") + F.lit(1.0) / F.col("n2")))
    diff = ratio_or_null("x1", "n1") - ratio_or_null("x2", "n2")
    z = F.when(se > 0, diff / se)
    with_z = t.withColumn("z", z).withColumn("p_value", F.when(F.col("z").isNotNull(), two_sided_normal_p("z")))
    adjusted = F.least(F.lit(1.0), F.col("p_value") * F.col("__m"))
    return with_z.withColumn("adjusted_p", adjusted).select(
        "segment_column", "segment_value", "n1", "x1", "n2", "x2", "z", "p_value", "adjusted_p",
        F.coalesce(F.col("adjusted_p") < F.lit(alpha), F.lit(False)).alias("significant"))


def _key_for(attrs: Sequence[str]) -> Column:
    """Canonical text key of a user's values on a set of attributes: sorted ``attr=value`` texts."""
    if not attrs:
        return F.lit("")
    parts = [F.concat(F.lit(a + "="), F.col(a)) for a in attrs]
    complete = F.greatest(*[F.col(a).isNull() for a in attrs]) if len(attrs) > 1 else F.col(attrs[0]).isNull()
    return F.when(~complete, F.concat_ws(SEP, F.array_sort(F.array(*parts))))


def drill_down_segments(events: DataFrame, spec: FunnelSpec, attributes: Sequence[str], min_size: int,
                        min_delta: float) -> DataFrame:
    """Divergence scan repeated inside each divergent segment over the remaining attributes.

    Level 1 holds the divergent segments (parent: the population). A level-k
    segment is split by each attribute not yet on its path; a sub-segment
    qualifies with at least ``min_size`` first-step users and an end-to-end
    rate at least ``min_delta`` away from its parent's. Users are first counted
    by their values of all attributes, once; every level adds up these counts.
    They are matched to parent segments by an equi-join on a canonical key of
    the parent's attribute values (no pairs are formed). Levels run until one is empty or
    the attributes run out; each level's qualifying rows are checkpointed to
    the shared folder so the plan does not grow with the depth.
    """
    from funnelcast.session import work_root

    spark = events.sparkSession
    work_root(spark)
    attributes = list(attributes)
    facts = user_facts(events, spec, attributes).groupBy(*[F.col(a).cast("string").alias(a) for a in attributes]).agg(
        F.count_if(fn.flag(0)).alias("__f"), F.count_if(fn.flag(spec.n_steps - 1)).alias("__l")).checkpoint(eager=True)
    threshold = max(int(min_size), 1)
    overall = facts.agg(fn.guard_total(F.coalesce(F.sum("__f"), F.lit(0)), spec).alias("__n"), F.sum("__l").alias("__x")) \
        .select(ratio_or_zero("__x", "__n").alias("__parent_e2e"))
    entries = [F.struct(F.lit(a).alias("__attr"), F.col(a).alias("__value")) for a in attributes]

    def qualify(members: DataFrame, depth: int) -> DataFrame:
        exploded = members.select("__path", "__used", "__parent_e2e", "__f", "__l", F.inline(F.array(*entries))) \
            .where(F.col("__value").isNotNull() & ~F.array_contains("__used", F.col("__attr")))
        counts = exploded.groupBy("__path", "__used", "__parent_e2e", "__attr", "__value").agg(
            F.sum("__f").alias("segment_n"), F.sum("__l").alias("__last"))
        return (
            counts.where(F.col("segment_n") >= F.lit(threshold))
            .withColumn("segment_end_to_end", ratio_or_zero("__last", "segment_n"))
            .withColumn("delta", F.col("segment_end_to_end") - F.col("__parent_e2e"))
            .where(F.abs(F.col("delta")) >= F.lit(float(min_delta)))
            .select(
                F.lit(depth).alias("level"),
                F.concat("__path", F.array(F.concat("__attr", F.lit("="), "__value"))).alias("path"),
                "segment_n", "segment_end_to_end", F.col("__parent_e2e").alias("parent_end_to_end"), "delta",
                F.array_sort(F.concat("__used", F.array("__attr"))).alias("__used"),
            )
        )

    empty = F.array().cast("array<string>")
    members = facts.withColumn("__path", empty).withColumn("__used", empty).crossJoin(F.broadcast(overall))
    levels = []
    for depth in range(1, len(attributes) + 1):
        level = qualify(members, depth).checkpoint(eager=True)
        used_sets = [tuple(r["__used"]) for r in level.select("__used").distinct().collect()]
        if not used_sets:
            break
        levels.append(level.drop("__used"))
        # Parents of the next level, keyed by the canonical text of their values.
        parents = level.select(
            F.col("path").alias("__path"), "__used", F.col("segment_end_to_end").alias("__parent_e2e"),
            F.concat_ws(SEP, F.array_sort("path")).alias("__key"))
        keyed = facts.select("__f", "__l", *attributes, F.inline(F.array(*[
            F.struct(F.array(*[F.lit(a) for a in used]).alias("__used"), _key_for(used).alias("__key"))
            for used in used_sets]))).where(F.col("__key").isNotNull())
        members = keyed.join(parents, ["__used", "__key"])
    if not levels:
        return spark.createDataFrame([], "level int, path array<string>, segment_n bigint, "
                                         "segment_end_to_end double, parent_end_to_end double, delta double")
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def divergence_by_week(events: DataFrame, spec: FunnelSpec, attributes: Sequence[str], min_size: int,
                       min_delta: float) -> DataFrame:
    """The divergence scan inside each weekly entry cohort, against the cohort's own rate.

    A user's cohort is the Monday (UTC) of their earliest timed first-step
    row. Segments are first-touch values; the per-cohort population row and
    every segment aggregate in the same pass, and a window per cohort over
    its gated rows attaches the cohort rate.
    """
    t = event_time_of(events, spec.time_col)
    entry = F.min(F.when(F.col(spec.step_col) == F.lit(spec.first_step), t))
    facts = user_facts(events, spec, attributes, extra={"__entry": entry}).where(F.col("__entry").isNotNull()) \
        .withColumn("week_start", utc_week_start("__entry"))
    members = segment_memberships(facts, spec, attributes, extra_cols=["week_start"])
    r0, rl = _first_last(spec)
    counts = members.groupBy("week_start", *SEGMENT_KEYS).agg(
        F.count_if(r0).alias("segment_n"), F.count_if(rl).alias("__last"))
    is_cohort = F.col("__attr_index") == F.lit(OVERALL_INDEX)
    rows = counts.where(is_cohort | (F.col("segment_n") >= F.lit(max(int(min_size), 1))))
    rate = ratio_or_zero("__last", "segment_n")
    cohort_rate = F.max(F.when(is_cohort, rate)).over(Window.partitionBy("week_start"))
    joined = rows.select("*", rate.alias("segment_end_to_end"), cohort_rate.alias("cohort_end_to_end")) \
        .where(~is_cohort).withColumn("delta", F.col("segment_end_to_end") - F.col("cohort_end_to_end"))
    return joined.where(F.abs(F.col("delta")) >= F.lit(float(min_delta))).select(
        "week_start", "segment_column", "segment_value", "segment_n", "segment_end_to_end", "cohort_end_to_end",
        "delta", direction("delta").alias("direction"))
