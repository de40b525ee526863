"""Data-quality reports on an event log: problems that change funnel results.

All reports are aggregations. Counts "by event" first reduce to one row
per event id (re-deliveries are identical rows), a shuffle on a uniformly
distributed key. Per-user reports aggregate by user with a partial phase, so
a placeholder id shared by many users does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.rates import ratio_or_zero
from funnelcast.functions.times import (MICROS_PER_SECOND, event_time_of, utc_date,
                                        whole_seconds_between)
from funnelcast.operators import funnel as fn
from funnelcast.operators.segments import user_facts
from funnelcast.spec import FunnelSpec

LATE_ARRIVAL_SECONDS = 3600


def normalized_step(step: Column) -> Column:
    """Step text with surrounding white space removed, lower-cased, ``-`` read as ``_``."""
    trimmed = F.regexp_replace(step, r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), "-", "_")


def _lateness_micros(received: Column, event_time: Column) -> Column:
    return F.unix_micros(received) - F.unix_micros(event_time)


def event_quality_report(events: DataFrame, spec: FunnelSpec, attributes: Sequence[str],
                         key: str = "event_id", received_col: str = "received_at") -> DataFrame:
    """Eight checks, one row each (zero allowed): repeated deliveries and per-event problems."""
    steps = list(spec.steps)
    t = event_time_of(events, spec.time_col)
    step = F.col(spec.step_col)
    per_event = events.groupBy(key).agg(
        F.count(F.lit(1)).alias("__copies"),
        F.first(F.col(spec.user_col)).alias("__user"),
        F.first(step).alias("__step"),
        F.first(t).alias("__t"),
        F.first(F.col(received_col)).alias("__received"),
        F.first(F.greatest(*[F.col(a).isNull() for a in attributes]) if attributes else F.lit(False)).alias("__null_attr"),
    )
    s = F.col("__step")
    late = _lateness_micros(F.col("__received"), F.col("__t"))
    totals = per_event.agg(
        (F.sum("__copies") - F.count(F.lit(1))).alias("repeated_delivery"),
        F.count_if(F.col("__user").isNull()).alias("null_user_id"),
        F.count_if(F.col("__t").isNull()).alias("no_event_time"),
        F.count_if(~s.isin(steps)).alias("non_funnel_step"),
        F.count_if(~s.isin(steps) & normalized_step(s).isin(steps)).alias("near_miss_step"),
        F.count_if(late > F.lit(LATE_ARRIVAL_SECONDS * MICROS_PER_SECOND)).alias("late_arrival"),
        F.count_if(late < F.lit(0)).alias("early_arrival"),
        F.count_if(F.col("__null_attr")).alias("null_attribute"),
    )
    checks = ["repeated_delivery", "null_user_id", "no_event_time", "non_funnel_step", "near_miss_step",
              "late_arrival", "early_arrival", "null_attribute"]
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("rows")) for c in checks
    ])))


def step_name_variants(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Step names that miss a funnel step only by case, white space or ``-``.

    rows counts raw rows of each variant text; users the distinct users
    carrying it; lost_users those of them with no row of the exact step.
    """
    steps = list(spec.steps)
    step = F.col(spec.step_col)
    canonical = normalized_step(step)
    is_variant = ~step.isin(steps) & canonical.isin(steps)
    variant_rows = events.where(is_variant).groupBy(spec.step_col).agg(
        F.count(F.lit(1)).alias("rows"), F.first(canonical).alias("canonical_step"))
    per_user = (
        fn.non_null_users(events, spec)
        .where(step.isin(steps) | is_variant)
        .groupBy(spec.user_col)
        .agg(
            F.collect_set(F.when(is_variant, F.struct(step.alias("v"), canonical.alias("c")))).alias("__variants"),
            F.collect_set(F.when(step.isin(steps), step)).alias("__exact"),
        )
        .where(F.size("__variants") > 0)
    )
    per_variant = (
        per_user.select(F.explode("__variants").alias("__x"), "__exact")
        .groupBy(F.col("__x.v").alias(spec.step_col))
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count_if(~F.array_contains("__exact", F.col("__x.c"))).alias("lost_users"),
        )
    )
    return (
        variant_rows.join(per_variant, spec.step_col, "left")
        .select(spec.step_col, "canonical_step", "rows",
                F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                F.coalesce("lost_users", F.lit(0)).cast("bigint").alias("lost_users"))
    )


def _attribute_pairs(df: DataFrame, attributes: Sequence[str], keep: Sequence[str]) -> DataFrame:
    return df.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes
    ])))


def attribute_value_profile(events: DataFrame, spec: FunnelSpec, attributes: Sequence[str]) -> DataFrame:
    """Per attribute and value (null included): rows, users and first-touch users."""
    by_rows = _attribute_pairs(events, attributes, [spec.user_col]).groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(spec.user_col).alias("users"))
    facts = user_facts(events, spec, attributes, with_flags=False)
    by_first = _attribute_pairs(facts, attributes, []).groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("first_touch_users"))
    joined = by_rows.join(
        by_first,
        (by_rows["attribute"] == by_first["attribute"]) & by_rows["value"].eqNullSafe(by_first["value"]),
        "left",
    )
    return joined.select(
        by_rows["attribute"], by_rows["value"], "rows", "users",
        F.coalesce("first_touch_users", F.lit(0)).cast("bigint").alias("first_touch_users"),
    )


def attribute_drift_users(events: DataFrame, spec: FunnelSpec, attributes: Sequence[str]) -> DataFrame:
    """Per attribute: users, users with two or more non-null values, users with null and non-null.

    Two distinct non-null values exist exactly when min != max, so one
    aggregation by user with min, max and null counts answers every attribute.
    """
    aggs = []
    for i, a in enumerate(attributes):
        c = F.col(a)
        aggs += [F.min(c).alias(f"__min{i}"), F.max(c).alias(f"__max{i}"),
                 F.count_if(c.isNull()).alias(f"__nulls{i}"), F.count(c).alias(f"__vals{i}")]
    per_user = fn.non_null_users(events, spec).groupBy(spec.user_col).agg(*aggs)
    totals = per_user.agg(
        F.count(F.lit(1)).alias("users_total"),
        *[F.count_if(F.col(f"__min{i}") != F.col(f"__max{i}")).alias(f"__chg{i}") for i in range(len(attributes))],
        *[F.count_if((F.col(f"__nulls{i}") > 0) & (F.col(f"__vals{i}") > 0)).alias(f"__wn{i}")
          for i in range(len(attributes))],
    )
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col("users_total").alias("users_total"),
                 F.col(f"__chg{i}").alias("users_with_changes"), F.col(f"__wn{i}").alias("users_with_nulls"))
        for i, a in enumerate(attributes)
    ])))


def first_touch_outside_funnel(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Users whose earliest event is not a funnel step, by that event's name."""
    facts = user_facts(events, spec, [])
    return (
        facts.where(~F.col("first_step_name").isin(list(spec.steps)))
        .groupBy("first_step_name")
        .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col(fn.flag(0))).alias("reached_first_step"))
    )


def out_of_order_reach(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Per step after the first: users reaching it, without the previous step, or earlier than it."""
    step = F.col(spec.step_col)
    t = event_time_of(events, spec.time_col)
    per_user = fn.non_null_users(events, spec).where(step.isin(list(spec.steps))).groupBy(spec.user_col).agg(
        *fn.flag_aggregates(spec),
        *[F.min(F.when(step == F.lit(s), t)).alias(f"__t{i}") for i, s in enumerate(spec.steps)],
    )
    aggs = []
    for i in range(1, spec.n_steps):
        aggs += [
            F.count_if(F.col(fn.flag(i))).alias(f"__reach{i}"),
            F.count_if(F.col(fn.flag(i)) & ~F.col(fn.flag(i - 1))).alias(f"__skip{i}"),
            F.count_if(F.col(f"__t{i}") < F.col(f"__t{i - 1}")).alias(f"__rev{i}"),
        ]
    if not aggs:
        return events.sparkSession.createDataFrame(
            [], "step_index int, step_name string, users_reached bigint, skipped_previous bigint, reversed bigint")
    totals = per_user.agg(*aggs)
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("step_index"), F.lit(spec.steps[i]).alias("step_name"),
                 F.col(f"__reach{i}").alias("users_reached"), F.col(f"__skip{i}").alias("skipped_previous"),
                 F.col(f"__rev{i}").alias("reversed"))
        for i in range(1, spec.n_steps)
    ])))


def repeated_step_events(events: DataFrame, spec: FunnelSpec, key: str = "event_id") -> DataFrame:
    """Per step: users with two or more distinct events of it, and the extra events they add."""
    steps_df = events.sparkSession.createDataFrame(
        list(enumerate(spec.steps)), "step_index int, step_name string")
    per_user_step = (
        fn.non_null_users(events, spec)
        .where(F.col(spec.step_col).isin(list(spec.steps)))
        .select(spec.user_col, spec.step_col, key)
        .distinct()
        .groupBy(spec.user_col, spec.step_col)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    per_step = per_user_step.groupBy(F.col(spec.step_col).alias("step_name")).agg(
        F.count_if(F.col("__n") >= 2).alias("users_with_repeats"),
        (F.sum("__n") - F.count(F.lit(1))).alias("extra_events"),
    )
    return steps_df.join(F.broadcast(per_step), "step_name", "left").select(
        "step_index", "step_name",
        F.coalesce("users_with_repeats", F.lit(0)).cast("bigint").alias("users_with_repeats"),
        F.coalesce("extra_events", F.lit(0)).cast("bigint").alias("extra_events"),
    )


def late_events_report(events: DataFrame, spec: FunnelSpec, key: str = "event_id",
                       received_col: str = "received_at") -> DataFrame:
    """Per UTC arrival day: events, events over an hour late, and the worst lateness in seconds."""
    t = event_time_of(events, spec.time_col)
    one = events.select(key, F.col(received_col).alias("__rcv"), t.alias("__t")).dropDuplicates([key])
    late = _lateness_micros(F.col("__rcv"), F.col("__t"))
    return one.groupBy(utc_date("__rcv").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late > F.lit(LATE_ARRIVAL_SECONDS * MICROS_PER_SECOND)).alias("late_events"),
        F.max(whole_seconds_between("__rcv", "__t")).alias("max_lateness_seconds"),
    )


def heavy_users_top(events: DataFrame, spec: FunnelSpec, k: int = 10, key: str = "event_id") -> DataFrame:
    """The k users with the most distinct events, with their share and distinct step names.

    The top-k is a per-partition top-k merged on one node (bounded by k);
    the total is a separate global count over the same de-duplicated events.
    """
    distinct = fn.non_null_users(events, spec).select(key, spec.user_col, spec.step_col).dropDuplicates([key])
    per_user = distinct.groupBy(spec.user_col).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(spec.step_col).alias("distinct_steps"))
    top = per_user.orderBy(F.col("events").desc(), F.col(spec.user_col).asc()).limit(k)
    total = distinct.agg(F.count(F.lit(1)).alias("__total"))
    ranked = top.crossJoin(F.broadcast(total)).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("events").desc(), F.col(spec.user_col).asc())))
    return ranked.select("rank", spec.user_col, "events", ratio_or_zero("events", "__total").alias("share"),
                         "distinct_steps")
