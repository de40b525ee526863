"""Time-aware funnel views: by event date, entry cohorts, step latencies, ordered funnels.

Times are parsed client times (see ``funnelcast.functions.times``); rows
without a valid time are left out wherever a time is needed. Dates, weeks
and hours are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.rates import ratio_or_zero
from funnelcast.functions.times import (MICROS_PER_SECOND, event_time_of,
                                        utc_date, utc_week_start)
from funnelcast.operators import funnel as fn
from funnelcast.spec import FunnelSpec

ORDERED_WINDOW_SECONDS = 86_400
# Time bucket splitting a user's rows for the ordered funnel (five minutes).
ORDERED_BUCKET_SECONDS = 300


def timed_funnel_rows(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """(user, step, event_time) of funnel-step rows with a user and a valid time."""
    t = event_time_of(events, spec.time_col)
    return (
        fn.non_null_users(events, spec)
        .where(F.col(spec.step_col).isin(list(spec.steps)))
        .select(spec.user_col, spec.step_col, t.alias("event_time"))
        .where(F.col("event_time").isNotNull())
    )


def step_reach_by_event_date(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Distinct users per UTC event date and step (a funnel dashboard's table)."""
    rows = timed_funnel_rows(events, spec)
    return rows.groupBy(utc_date("event_time").alias("event_date"), F.col(spec.step_col).alias("step_name")).agg(
        F.count_distinct(spec.user_col).alias("users"))


def user_day_funnel_steps(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """The step table with each (user, UTC date) pair as one funnel entrant."""
    rows = timed_funnel_rows(events, spec).withColumn(
        "__entrant", F.struct(F.col(spec.user_col).alias("u"), utc_date("event_time").alias("d")))
    day_spec = spec.with_(user_col="__entrant")
    flags = rows.groupBy("__entrant").agg(*fn.flag_aggregates(day_spec))
    return fn.step_rows(fn.funnel_counts(flags, day_spec), day_spec).select(*fn.STEP_COLUMNS)


def _entry_aggregates(spec: FunnelSpec, t: Column) -> list[Column]:
    step = F.col(spec.step_col)
    return [F.min(F.when(step == F.lit(spec.first_step), t)).alias("__entry_time")]


def users_with_entry(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Per user with a funnel-step row: step flags and the earliest timed first-step instant."""
    t = event_time_of(events, spec.time_col)
    return (
        fn.non_null_users(events, spec)
        .where(F.col(spec.step_col).isin(list(spec.steps)))
        .groupBy(spec.user_col)
        .agg(*fn.flag_aggregates(spec), *_entry_aggregates(spec, t))
    )


def daily_entrants_conversion(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Per UTC entry date: entrants and the share that ever reach the last step."""
    users = users_with_entry(events, spec).where(F.col("__entry_time").isNotNull())
    last = fn.flag(spec.n_steps - 1)
    return users.groupBy(utc_date("__entry_time").alias("entry_date")).agg(
        F.count(F.lit(1)).alias("entrants"), F.count_if(F.col(last)).alias("converters"),
    ).withColumn("conversion", ratio_or_zero("converters", "entrants"))


def weekly_cohort_steps(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Step table of each weekly entry cohort (Monday of the earliest timed first-step row)."""
    users = users_with_entry(events, spec).where(F.col("__entry_time").isNotNull()).withColumn(
        "week_start", utc_week_start("__entry_time"))
    counts = fn.funnel_counts(users, spec, ["week_start"])
    return fn.step_rows(counts, spec, ["week_start"])


def weekly_funnel_comparison(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Each weekly cohort's step conversion beside the immediately preceding week's cohort.

    The previous cohort comes from a lag over weeks per step (a step has one
    row per cohort week); it counts only when it is exactly seven days earlier.
    """
    steps = weekly_cohort_steps(events, spec)
    w = Window.partitionBy("step_index").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev = F.when(prev_week == F.date_sub("week_start", 7), F.lag("step_conversion").over(w))
    return steps.select(
        "week_start", "step_index", "step_name", "users_reached", "step_conversion",
        prev.alias("prev_step_conversion"),
    ).withColumn("change", F.col("step_conversion") - F.col("prev_step_conversion"))


def first_step_gaps(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Per user and non-terminal step: seconds from the earliest time at it to the earliest at the next.

    Negative gaps (next step earlier) are left out.
    """
    rows = timed_funnel_rows(events, spec)
    step = F.col(spec.step_col)
    per_user = rows.groupBy(spec.user_col).agg(
        *[F.min(F.when(step == F.lit(s), F.col("event_time"))).alias(f"__t{i}") for i, s in enumerate(spec.steps)])
    entries = [
        F.struct(F.lit(i).alias("step_index"),
                 (F.unix_micros(f"__t{i + 1}") - F.unix_micros(f"__t{i}")).alias("gap_micros"))
        for i in range(spec.n_steps - 1)
    ]
    if not entries:
        return rows.sparkSession.createDataFrame([], "step_index int, gap_micros bigint, gap double")
    return per_user.select(F.inline(F.array(*entries))).where(F.col("gap_micros") >= 0).withColumn(
        "gap", F.col("gap_micros") / F.lit(float(MICROS_PER_SECOND)))


def exact_lower_quantile(values: DataFrame, group_col: str, value_col: str, q: float = 0.5,
                         accuracy: int = 1_000_000, margin: float = 1e-4) -> DataFrame:
    """Per group, the smallest value with at least a fraction q of the values at or below it.

    Exact without gathering a group's values in one task, in two passes over
    ``values`` (pass a checkpointed frame so it is not recomputed). Pass 1:
    a quantile sketch brackets the target rank within +-margin. Pass 2: one
    aggregation counts the values below the bracket and summarizes the
    values inside it (about 2 * margin of the group) per distinct value,
    which a running sum then ranks exactly.
    """
    stats = values.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx(value_col, [max(q - margin, 0.0), min(q + margin, 1.0)], accuracy).alias("__b"),
    ).select(group_col, F.ceil(F.lit(q) * F.col("__n")).cast("bigint").alias("__k"),
             F.col("__b")[0].alias("__lo"), F.col("__b")[1].alias("__hi"))
    v = F.col(value_col)
    in_band = (v >= F.col("__lo")) & (v <= F.col("__hi"))
    summary = values.join(F.broadcast(stats), group_col).groupBy(
        group_col, "__k", F.when(in_band, v).alias("__band")).agg(
        F.count_if(v < F.col("__lo")).alias("__below"), F.count(F.lit(1)).alias("__c"))
    by_group = Window.partitionBy(group_col)
    ranked = summary.withColumn("__below_all", F.sum("__below").over(by_group)).where(F.col("__band").isNotNull())
    running = Window.partitionBy(group_col).orderBy("__band").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn("__cum", F.col("__below_all") + F.sum("__c").over(running))
    return ranked.where(F.col("__cum") >= F.col("__k")).groupBy(group_col).agg(F.min("__band").alias("quantile"))


def _steps_frame(spark, spec: FunnelSpec, non_terminal: bool = True) -> DataFrame:
    steps = spec.steps[:-1] if non_terminal else spec.steps
    return spark.createDataFrame(list(enumerate(steps)), "step_index int, step_name string")


def step_time_to_next(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Per non-terminal step: users with a gap to the next step, exact lower median and mean (seconds)."""
    from funnelcast.session import work_root

    work_root(events.sparkSession)
    # Gaps are read three times (counts, sketch, exact rank); checkpoint them once.
    gaps = first_step_gaps(events, spec).checkpoint(eager=True)
    # The mean sums whole microseconds exactly, so it does not depend on the summation order.
    total = F.sum(F.col("gap_micros").cast("decimal(38,0)")).cast("double")
    stats = gaps.groupBy("step_index").agg(
        F.count(F.lit(1)).alias("users"),
        (total / F.count(F.lit(1)).cast("double") / F.lit(float(MICROS_PER_SECOND))).alias("mean_seconds"))
    median = exact_lower_quantile(gaps, "step_index", "gap", 0.5).withColumnRenamed("quantile", "median_seconds")
    steps = _steps_frame(events.sparkSession, spec)
    return steps.join(F.broadcast(stats), "step_index", "left").join(F.broadcast(median), "step_index", "left").select(
        "step_index", "step_name", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        "median_seconds", "mean_seconds")


def step_latency_quantiles_approx(events: DataFrame, spec: FunnelSpec, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of the step-to-next gaps (bounded-memory sketches)."""
    gaps = first_step_gaps(events, spec)
    q = gaps.groupBy("step_index").agg(F.percentile_approx("gap", [0.5, 0.9, 0.99], accuracy).alias("__q"))
    steps = _steps_frame(events.sparkSession, spec)
    return steps.join(F.broadcast(q), "step_index", "left").select(
        "step_index", "step_name", F.col("__q")[0].alias("p50_seconds"), F.col("__q")[1].alias("p90_seconds"),
        F.col("__q")[2].alias("p99_seconds"))


def _bucket_chains(rows: DataFrame, n: int, user: str) -> DataFrame:
    """One row per (user, time bucket) with what its rows add to chains of steps in order.

    For each step k: ``__s{k}``, the latest start of a chain from step 0 that
    the bucket completes alone, ``__d{k}``, the shortest such chain, and for
    each j < k ``__e{j}_{k}``, the earliest time at which the bucket completes
    step k for a user who had completed step j before it.
    """
    so_far = Window.partitionBy(user, "__b").orderBy("__us").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # __from{k}: the smallest step that a chain within the bucket continues from to end at this row (-1: from nothing).
    df = rows.select("*", F.when(F.col("__i") == 0, F.lit(-1)).alias("__from0"),
                     F.when(F.col("__i") == 0, F.col("__us")).alias("__start0"))
    for k in range(1, n):
        here = F.col("__i") == k
        df = df.select(
            "*", F.when(here, F.least(F.lit(k - 1), F.min(f"__from{k - 1}").over(so_far))).alias(f"__from{k}"),
            F.when(here, F.max(f"__start{k - 1}").over(so_far)).alias(f"__start{k}"))
    found = []
    for k in range(n):
        found += [F.max(f"__start{k}").alias(f"__s{k}"), F.min(F.col("__us") - F.col(f"__start{k}")).alias(f"__d{k}")]
        found += [F.min(F.when(F.col(f"__from{k}") <= j, F.col("__us"))).alias(f"__e{j}_{k}") for j in range(k)]
    return df.groupBy(user, "__b").agg(*found)


def ordered_funnel_window(events: DataFrame, spec: FunnelSpec, window_seconds: int = ORDERED_WINDOW_SECONDS,
                          bucket_seconds: int = ORDERED_BUCKET_SECONDS) -> DataFrame:
    """Strictly ordered funnel: users passing s0..sk at non-decreasing times within a window of s0.

    Rows are chained within short time buckets of each user, so the rows of a
    placeholder id that many shoppers share are spread over many tasks. Each
    bucket becomes one row; running maxima over a user's buckets then carry the
    latest start of a chain up to each step. A chain that crosses buckets is
    shortest from that start to the earliest completion in the later bucket.
    """
    n, user = spec.n_steps, spec.user_col
    w_micros = int(window_seconds) * MICROS_PER_SECOND
    b_micros = int(bucket_seconds) * MICROS_PER_SECOND
    step_idx = F.array_position(F.array(*[F.lit(s) for s in spec.steps]), F.col(spec.step_col)).cast("int") - 1
    # Repeated rows of a step at one time add nothing, and could fill one bucket.
    rows = timed_funnel_rows(events, spec).select(
        user, step_idx.alias("__i"), F.unix_micros("event_time").alias("__us")).distinct().withColumn(
        "__b", F.floor(F.col("__us") / F.lit(b_micros)))
    df = _bucket_chains(rows, n, user)
    before = Window.partitionBy(user).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    for k in range(n):
        carried = [F.when(F.col(f"__e{j}_{k}").isNotNull(), F.col(f"__before{j}")) for j in range(k)]
        latest = F.greatest(f"__s{k}", *carried) if carried else F.col(f"__s{k}")
        df = df.withColumn(f"__latest{k}", latest).withColumn(f"__before{k}", F.max(f"__latest{k}").over(before))
    within = []
    for k in range(n):
        spans = [F.col(f"__d{k}"), *[F.col(f"__e{j}_{k}") - F.col(f"__before{j}") for j in range(k)]]
        shortest = F.least(*spans) if k else spans[0]
        within.append(F.coalesce(F.min(shortest) <= F.lit(w_micros), F.lit(False)).alias(f"__o{k}"))
    per_user = df.groupBy(user).agg(*within)
    totals = per_user.agg(*[F.count_if(F.col(f"__o{k}")).alias(f"__u{k}") for k in range(n)])
    entries = []
    for k, s in enumerate(spec.steps):
        conv = F.lit(1.0) if k == 0 else ratio_or_zero(f"__u{k}", f"__u{k - 1}")
        entries.append(F.struct(F.lit(k).alias("step_index"), F.lit(s).alias("step_name"),
                                F.col(f"__u{k}").alias("users_in_order"), conv.alias("conversion_from_previous")))
    return totals.select(F.inline(F.array(*entries)))


def approx_step_reach(events: DataFrame, spec: FunnelSpec, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per step in one pass and no shuffle by user.

    One HyperLogLog++ sketch per step, merged from per-partition partial
    sketches; repeated rows do not change a sketch.
    """
    user, step = F.col(spec.user_col), F.col(spec.step_col)
    sketches = events.where(user.isNotNull()).agg(*[
        F.approx_count_distinct(F.when(step == F.lit(s), user), rsd).alias(f"__a{i}")
        for i, s in enumerate(spec.steps)])
    return sketches.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("step_index"), F.lit(s).alias("step_name"),
                 F.col(f"__a{i}").cast("bigint").alias("approx_users"))
        for i, s in enumerate(spec.steps)])))


def time_to_convert(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Seconds from a user's earliest timed first-step row to their earliest timed last-step row.

    One row: converters counted (both times present, last not before first),
    the exact lower median and the mean, both in seconds.
    """
    from funnelcast.session import work_root

    rows = timed_funnel_rows(events, spec)
    step = F.col(spec.step_col)
    per_user = rows.groupBy(spec.user_col).agg(
        F.min(F.when(step == F.lit(spec.first_step), F.col("event_time"))).alias("__t0"),
        F.min(F.when(step == F.lit(spec.last_step), F.col("event_time"))).alias("__t1"))
    work_root(events.sparkSession)
    gaps = per_user.select(F.lit(0).alias("__g"), (F.unix_micros("__t1") - F.unix_micros("__t0")).alias("gap_micros")) \
        .where(F.col("gap_micros") >= 0).withColumn("gap", F.col("gap_micros") / F.lit(float(MICROS_PER_SECOND))) \
        .checkpoint(eager=True)
    total = F.sum(F.col("gap_micros").cast("decimal(38,0)")).cast("double")
    stats = gaps.agg(F.count(F.lit(1)).alias("converters"),
                     (total / F.count(F.lit(1)).cast("double") / F.lit(float(MICROS_PER_SECOND))).alias("mean_seconds"))
    # A global aggregate gives one row (null median) even when nobody converted.
    median = exact_lower_quantile(gaps, "__g", "gap", 0.5).agg(F.max("quantile").alias("median_seconds"))
    return stats.crossJoin(median).select("converters", "median_seconds", "mean_seconds")
