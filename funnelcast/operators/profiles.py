"""User profiles: current version per user, profile-based segments, and drift from first touch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.operators import funnel as fn
from funnelcast.operators.segments import SEGMENT_KEYS, segment_memberships, user_facts
from funnelcast.spec import FunnelSpec

PROFILE_ATTRIBUTES = ["device", "acquisition_source", "country_code", "signup_week", "plan_tier"]
PROFILE_COLUMNS = ["user_id", *PROFILE_ATTRIBUTES, "updated_at"]


def reduce_profile_versions(versions: DataFrame, key: str = "user_id") -> DataFrame:
    """One row per user: the latest version, and how many distinct versions were seen.

    The latest is the greatest ``updated_at``; equal times go to the greatest
    (device, acquisition_source, country_code, signup_week, plan_tier), in
    that order, nulls lowest. The reduction is associative and idempotent, so
    it can fold batches in any order and re-applied rows change nothing.
    """
    ordered = F.struct("updated_at", *PROFILE_ATTRIBUTES)
    best = versions.groupBy(key).agg(
        F.max(ordered).alias("__best"),
        F.count_distinct(F.struct(*PROFILE_ATTRIBUTES, "updated_at")).alias("versions"),
    )
    return best.select(key, *[F.col(f"__best.{c}").alias(c) for c in PROFILE_ATTRIBUTES],
                       F.col("__best.updated_at").alias("updated_at"), "versions")


def current_user_profiles(profiles: DataFrame) -> DataFrame:
    return reduce_profile_versions(profiles.select(*PROFILE_COLUMNS))


def funnel_by_profile_segment(events: DataFrame, profiles: DataFrame, spec: FunnelSpec,
                              attributes: Sequence[str] = tuple(PROFILE_ATTRIBUTES), min_size: int = 200) -> DataFrame:
    """Segment funnels where a user's segment is their current profile's value.

    Per-user step flags come from the events; they are joined with the
    current profiles by user (both sides one row per user, shuffled on the
    same key). Users without a profile have no segment but still count in
    the population.
    """
    flags = fn.user_flags(events, spec)
    current = current_user_profiles(profiles).select("user_id", *attributes)
    facts = flags.join(current, flags[spec.user_col] == current["user_id"], "left").drop(current["user_id"])
    members = segment_memberships(facts, spec, list(attributes))
    counts = fn.funnel_counts(members, spec, SEGMENT_KEYS)
    is_all = F.col("__attr_index") == F.lit(-1)
    rows = counts.where(is_all | (F.col(fn.reached(0)) >= F.lit(max(int(min_size), 1))))
    whole = Window.partitionBy()
    rate = fn.end_to_end(spec)
    with_population = rows.select(
        "*", rate.alias("end_to_end_conversion"), F.max(F.when(is_all, rate)).over(whole).alias("__overall"))
    return with_population.where(~is_all).select(
        "segment_column", "segment_value", F.col(fn.reached(0)).alias("total_users"), "end_to_end_conversion",
        (F.col("end_to_end_conversion") - F.col("__overall")).alias("delta"))


def profile_event_mismatch(events: DataFrame, profiles: DataFrame, spec: FunnelSpec,
                           attributes: Sequence[str]) -> DataFrame:
    """Per attribute: users compared, users whose first touch differs from their current profile,
    and event users without any profile."""
    first = user_facts(events, spec, attributes, with_flags=False)
    current = current_user_profiles(profiles).select(
        F.col("user_id").alias("__pu"), *[F.col(a).alias(f"__p_{a}") for a in attributes])
    joined = first.join(current, first[spec.user_col] == current["__pu"], "left")
    aggs = [F.count_if(F.col("__pu").isNull()).alias("__without")]
    for i, a in enumerate(attributes):
        ev, pr = F.col(a).cast("string"), F.col(f"__p_{a}").cast("string")
        both = ev.isNotNull() & pr.isNotNull()
        aggs += [F.count_if(both).alias(f"__cmp{i}"), F.count_if(both & (ev != pr)).alias(f"__diff{i}")]
    totals = joined.agg(*aggs)
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(f"__cmp{i}").alias("users_compared"),
                 F.col(f"__diff{i}").alias("users_differing"), F.col("__without").alias("users_without_profile"))
        for i, a in enumerate(attributes)])))

