"""Overall funnel: per-user step flags, reach, continuation, rates, drop-off.

A user reached a step when they have any event whose step name equals it
exactly; order, time and repeats do not matter. ``users_continued`` of a
non-terminal step counts users who reached it and the next step (an
intersection of two adjacent steps, not a cumulative funnel). The last step
has continued = reached and conversion 1.0. End-to-end conversion is
last-step users over first-step users and may exceed 1.

Plan shape: one filter that reaches the Parquet scan (null users and
non-funnel steps are dropped there), one hash aggregation by user with a
partial phase (a user with millions of events is collapsed per map
partition before the shuffle), then a global aggregation of boolean flags.
Flags replace one ``count(distinct)`` per step, which would expand every row
once per step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.rates import ratio_or_zero
from funnelcast.spec import DEFAULT_HIGH_DROP_OFF, FunnelSpec

STEP_COLUMNS = ["step_index", "step_name", "users_reached", "users_continued", "step_conversion", "drop_off"]


def flag(i: int) -> str:
    """Internal name of the per-user flag of step ``i``."""
    return f"__r{i}"


def reached(i: int) -> str:
    return f"__reached{i}"


def continued(i: int) -> str:
    return f"__continued{i}"


def non_null_users(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Events with a user id: a null id is not a user anywhere in the analysis."""
    return events.where(F.col(spec.user_col).isNotNull())


def funnel_rows(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """(user, step) of events whose step name is exactly a funnel step."""
    return (
        non_null_users(events, spec)
        .where(F.col(spec.step_col).isin(list(spec.steps)))
        .select(spec.user_col, spec.step_col)
    )


def flag_aggregates(spec: FunnelSpec, step_col: str | None = None) -> list[Column]:
    """``bool_or(step == s_i)`` for every step: one flag column per step."""
    step = F.col(step_col or spec.step_col)
    return [F.bool_or(step == F.lit(s)).alias(flag(i)) for i, s in enumerate(spec.steps)]


def user_flags(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """One row per user with at least one funnel-step event: user, __r0 .. __rN."""
    return funnel_rows(events, spec).groupBy(spec.user_col).agg(*flag_aggregates(spec))


def count_aggregates(spec: FunnelSpec) -> list[Column]:
    """Reached and continued counts over per-user flag rows."""
    out = []
    n = spec.n_steps
    for i in range(n):
        out.append(F.count_if(F.col(flag(i))).alias(reached(i)))
        if i < n - 1:
            out.append(F.count_if(F.col(flag(i)) & F.col(flag(i + 1))).alias(continued(i)))
    return out


def funnel_counts(flags: DataFrame, spec: FunnelSpec, group_cols: Sequence[str] = ()) -> DataFrame:
    """Wide counts: one row per group with __reached_i and __continued_i.

    Without group columns this is a global aggregate: exactly one row, even
    over no input.
    """
    if group_cols:
        return flags.groupBy(*group_cols).agg(*count_aggregates(spec))
    return flags.agg(*count_aggregates(spec))


def step_conversion(spec: FunnelSpec, i: int) -> Column:
    """Conversion of step i from wide counts (1.0 for the last step)."""
    if i == spec.n_steps - 1:
        return F.lit(1.0)
    return ratio_or_zero(continued(i), reached(i))


def end_to_end(spec: FunnelSpec) -> Column:
    """Last-step users over first-step users (0.0 when nobody is at the first step)."""
    return ratio_or_zero(reached(spec.n_steps - 1), reached(0))


def step_rows(counts: DataFrame, spec: FunnelSpec, group_cols: Sequence[str] = (),
              keep: Sequence[str] = ()) -> DataFrame:
    """Long step table from wide counts: one row per group and step."""
    n = spec.n_steps
    structs = []
    for i, s in enumerate(spec.steps):
        cont = F.col(continued(i)) if i < n - 1 else F.col(reached(i))
        structs.append(
            F.struct(
                F.lit(i).alias("step_index"),
                F.lit(s).alias("step_name"),
                F.col(reached(i)).alias("users_reached"),
                cont.alias("users_continued"),
                step_conversion(spec, i).alias("step_conversion"),
            )
        )
    return (
        counts.select(*group_cols, *keep, F.inline(F.array(*structs)))
        .withColumn("drop_off", F.lit(1.0) - F.col("step_conversion"))
    )


def funnel_steps(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """The overall step table: reached, continued, conversion, drop-off per step."""
    return step_rows(funnel_counts(user_flags(events, spec), spec), spec).select(*STEP_COLUMNS)


def no_first_step_error(spec: FunnelSpec) -> Column:
    return F.raise_error(F.lit(
        f"Nobody entered the funnel: no event is named '{spec.first_step}'. "
        f"Name steps exactly as the column {spec.step_col} does."
    ))


def guard_total(total: Column, spec: FunnelSpec) -> Column:
    """``total``, or a job failure when it is 0 (no user at the first step)."""
    return F.when(total == F.lit(0), no_first_step_error(spec)).otherwise(total)


def funnel_summary(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """One row: total_users, end_to_end_conversion, step_order.

    The job fails when no user reached the first step.
    """
    counts = funnel_counts(user_flags(events, spec), spec)
    return counts.select(
        guard_total(F.col(reached(0)), spec).cast("bigint").alias("total_users"),
        end_to_end(spec).alias("end_to_end_conversion"),
        F.array(*[F.lit(s) for s in spec.steps]).alias("step_order"),
    )


def step_reach(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    return funnel_steps(events, spec).select("step_index", "step_name", "users_reached")


def step_continuation(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Users who reached each non-terminal step and also the next one."""
    counts = funnel_counts(user_flags(events, spec), spec)
    rows = [
        F.struct(
            F.lit(i).alias("step_index"),
            F.lit(s).alias("step_name"),
            F.lit(spec.steps[i + 1]).alias("next_step_name"),
            F.col(continued(i)).alias("users_continued"),
        )
        for i, s in enumerate(spec.steps[:-1])
    ]
    if not rows:
        return counts.select(F.inline(F.array().cast(
            "array<struct<step_index:int,step_name:string,next_step_name:string,users_continued:bigint>>")))
    return counts.select(F.inline(F.array(*rows)))


def user_step_flags(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """One row per user with a funnel-step event; one boolean column per step."""
    return user_flags(events, spec).select(
        spec.user_col, *[F.col(flag(i)).alias(s) for i, s in enumerate(spec.steps)]
    )


def biggest_drop_off(steps: DataFrame, spec: FunnelSpec, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group, the non-terminal step with the greatest drop-off rate.

    Ties go to the earliest step. A one-step funnel has no such step.
    """
    candidates = steps.where(F.col("step_index") < F.lit(spec.n_steps - 1))
    if not group_cols:
        return candidates.orderBy(F.col("drop_off").desc(), F.col("step_index").asc()).limit(1)
    w = Window.partitionBy(*group_cols).orderBy(F.col("drop_off").desc(), F.col("step_index").asc())
    return candidates.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def high_drop_off_steps(steps: DataFrame, spec: FunnelSpec, group_cols: Sequence[str] = (),
                        threshold: float = DEFAULT_HIGH_DROP_OFF) -> DataFrame:
    """Steps to highlight: drop-off strictly above ``threshold``, plus the biggest.

    ``is_biggest`` marks the biggest drop-off of the group. One window per
    group (a group holds one row per step) ranks the non-terminal steps.
    """
    terminal = F.col("step_index") == F.lit(spec.n_steps - 1)
    order = [terminal.asc(), F.col("drop_off").desc(), F.col("step_index").asc()]
    w = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    ranked = steps.withColumn(
        "is_biggest", (F.row_number().over(w) == 1) & ~terminal & F.lit(spec.n_steps >= 2)
    )
    return ranked.where((F.col("drop_off") > F.lit(float(threshold))) | F.col("is_biggest"))


def step_event_counts(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Raw rows per funnel step (repeats and null users included) and all rows.

    A single global aggregate over one scan: no shuffle.
    """
    step = F.col(spec.step_col)
    counts = events.agg(
        F.count(F.lit(1)).alias("all_rows"),
        *[F.count_if(step == F.lit(s)).alias(f"__n{i}") for i, s in enumerate(spec.steps)],
    )
    rows = [
        F.struct(F.lit(i).alias("step_index"), F.lit(s).alias("step_name"), F.col(f"__n{i}").alias("event_rows"))
        for i, s in enumerate(spec.steps)
    ]
    return counts.select(F.inline(F.array(*rows)), "all_rows")
