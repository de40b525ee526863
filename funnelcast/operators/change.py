"""Why conversion changed from one weekly cohort to the next: who came, and how they converted.

A change in conversion has two sources. The cohort can hold more users of
segments that convert well (mix), or its segments can convert better than before
(rate). Each segment's two effects use the means of both weeks, so that together
the effects of all segments make up the whole change, with nothing left over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.times import utc_week_start
from funnelcast.operators import funnel as fn
from funnelcast.operators.segments import user_facts
from funnelcast.spec import FunnelSpec


def cohort_segment_counts(events: DataFrame, spec: FunnelSpec, attributes: Sequence[str]) -> DataFrame:
    """Users and converters of each weekly entry cohort, in all (``attribute`` null) and per first-touch value.

    A cohort's week starts on the Monday of its users' earliest timed first-step
    row. A null value is a segment of its own. A converter has any last-step row.
    """
    entry = F.min(F.when(F.col(spec.step_col) == F.lit(spec.first_step), F.col("__event_time")))
    facts = user_facts(events, spec, attributes, extra={"__entry_time": entry}).where(F.col("__entry_time").isNotNull())
    values = [F.struct(F.lit(a).cast("string").alias("attribute"), (F.col(a) if a else F.lit(None)).cast("string").alias("value"))
              for a in (None, *attributes)]
    return facts.select(
        utc_week_start("__entry_time").alias("week_start"), F.col(fn.flag(spec.n_steps - 1)).cast("boolean").alias("converted"),
        F.inline(F.array(*values))).groupBy("week_start", "attribute", "value").agg(
            F.count(F.lit(1)).alias("users"), F.count_if("converted").alias("converters"))


def conversion_change_drivers(events: DataFrame, spec: FunnelSpec, attributes: Sequence[str]) -> DataFrame:
    """Mix and rate effect of each segment on each week's change in conversion since the week before.

    Weeks without a cohort in the week before are left out. A value that one of
    the two cohorts lacks has share 0 and a null conversion there; its effects
    use the conversion of the other cohort for both.
    """
    # Totals and segments both read these rows: one per week, attribute and value.
    counts = cohort_segment_counts(events, spec, attributes).checkpoint()

    def beside_previous(rows: DataFrame, keys: list[str]) -> DataFrame:
        """Each row's counts under its own week, and again as those of the week before under the next one."""
        zero = F.lit(0).cast("bigint")
        own = rows.select("week_start", *keys, "users", "converters", zero.alias("prev_users"), zero.alias("prev_converters"))
        later = rows.select(F.date_add("week_start", 7).alias("week_start"), *keys, zero.alias("users"), zero.alias("converters"),
                            F.col("users").alias("prev_users"), F.col("converters").alias("prev_converters"))
        columns = ["users", "converters", "prev_users", "prev_converters"]
        return own.unionByName(later).groupBy("week_start", *keys).agg(*[F.sum(c).alias(c) for c in columns])

    totals = beside_previous(counts.where(F.col("attribute").isNull()), []).where("users > 0 and prev_users > 0").select(
        "week_start", F.col("users").alias("all_users"), F.col("prev_users").alias("all_prev_users"),
        (F.col("converters") / F.col("users")).alias("r"), (F.col("prev_converters") / F.col("prev_users")).alias("p"))
    segments = beside_previous(counts.where(F.col("attribute").isNotNull()), ["attribute", "value"])
    # One row per week.
    joined = segments.join(F.broadcast(totals), "week_start").select(
        "week_start", "attribute", "value", "r", "p",
        (F.col("users") / F.col("all_users")).alias("share"), (F.col("prev_users") / F.col("all_prev_users")).alias("prev_share"),
        F.try_divide("converters", "users").alias("conversion"),
        F.try_divide("prev_converters", "prev_users").alias("prev_conversion"))
    now = F.coalesce("conversion", "prev_conversion")
    before = F.coalesce("prev_conversion", "conversion")
    mix = (F.col("share") - F.col("prev_share")) * ((now + before) / 2 - (F.col("r") + F.col("p")) / 2)
    rate = (now - before) * (F.col("share") + F.col("prev_share")) / 2
    return joined.select("week_start", "attribute", "value", "share", "prev_share", "conversion", "prev_conversion",
                         mix.alias("mix_effect"), rate.alias("rate_effect"), (F.col("r") - F.col("p")).alias("cohort_change"))
