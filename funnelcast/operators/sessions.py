"""Visits: a user's events without a long pause between them.

A user's events are ordered by time, equal times by event id, and a session ends
where the next event is more than ``gap_seconds`` later. One shared id can hold a
large part of all events, so no step here needs all events of a user in one
place. Events are first grouped by user and time slot. A slot is shorter than
the pause that ends a session, so its events always belong together, and a user
has at most one row per slot, however many events lie in it. Only these rows are
put in order per user, to find the pauses between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.times import MICROS_PER_SECOND, event_time_of, seconds_between
from funnelcast.operators.timing import exact_lower_quantile
from funnelcast.spec import FunnelSpec

SESSION_GAP_SECONDS = 1800
#: Longest time slot; shorter gaps get slots of their own length.
SLOT_SECONDS = 300


def _slotted_events(events: DataFrame, spec: FunnelSpec, gap_seconds: int) -> DataFrame:
    """``user``, ``slot`` and ``at`` (time, id and step) of each event with a user and a time, once per event id.

    Rows are dealt by user and slot, and what follows groups by these, so this
    is the only time that events are shuffled.
    """
    micros = min(SLOT_SECONDS, gap_seconds) * MICROS_PER_SECOND
    timed = events.where(F.col(spec.user_col).isNotNull()).select(
        F.col(spec.user_col).alias("user"), event_time_of(events, spec.time_col).alias("time"),
        F.col(spec.tiebreak_col).alias("id"), F.col(spec.step_col).alias("step")).where(F.col("time").isNotNull())
    slotted = timed.withColumn("slot", F.floor(F.unix_micros("time") / F.lit(micros)))
    return slotted.repartition("user", "slot").dropDuplicates(["user", "slot", "id"]).select(
        "user", "slot", F.struct("time", "id", "step").alias("at"))


def _paused(later: Column, earlier: Column, gap_seconds: int) -> Column:
    """Whether more than the gap lies between two instants."""
    return F.unix_micros(later) - F.unix_micros(earlier) > F.lit(gap_seconds * MICROS_PER_SECOND)


def journey_sessions(events: DataFrame, spec: FunnelSpec, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session: when it began and ended, its events, first, last and deepest funnel step.

    ``deepest_step`` is the step of ``spec`` latest in funnel order that occurs
    under exactly that name, or null. Events without a user or a valid time lie
    in no session; repeated deliveries count once.
    """
    depth = F.array_position(F.array(*[F.lit(s) for s in spec.steps]), F.col("at.step"))
    slots = _slotted_events(events, spec, gap_seconds).groupBy("user", "slot").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("events"), F.max(depth).alias("depth"))
    by_user = Window.partitionBy("user").orderBy("slot")
    begins = F.coalesce(_paused(F.col("first.time"), F.lag("last.time").over(by_user), gap_seconds), F.lit(True))
    sessions = slots.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(by_user)).groupBy(
        "user", "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"),
                               F.max("depth").alias("depth"))
    return sessions.select(
        F.col("user").alias(spec.user_col),
        F.col("first.time").alias("session_start"), F.col("last.time").alias("session_end"),
        seconds_between("last.time", "first.time").alias("duration_seconds"), "events",
        F.col("first.step").alias("entry_step"), F.col("last.step").alias("exit_step"),
        F.when(F.col("depth") > 0, F.element_at(F.array(*[F.lit(s) for s in spec.steps]), F.col("depth").cast("int")))
        .alias("deepest_step"))


def session_moves(events: DataFrame, spec: FunnelSpec, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per event: ``user``, its step, the next step of its session and the microseconds until then.

    The last event of a session has neither. Within a slot the next event is
    looked up among the slot's own; the slot's last event finds it in the
    user's next slot.
    """
    slot = Window.partitionBy("user", "slot").orderBy("at")
    # Both parts below read these rows, so they are kept once.
    linked = _slotted_events(events, spec, gap_seconds).select(
        "user", "slot", "at", F.lead("at").over(slot).alias("next"),
        F.first("at").over(slot).alias("first")).checkpoint()
    by_user = Window.partitionBy("user").orderBy("slot")
    ends = linked.where(F.col("next").isNull()).select("user", "at", F.lead("first").over(by_user).alias("next"))
    ends = ends.withColumn("next", F.when(~_paused(F.col("next.time"), F.col("at.time"), gap_seconds), F.col("next")))
    moves = linked.where(F.col("next").isNotNull()).select("user", "at", "next").unionByName(ends)
    return moves.select("user", F.col("at.step").alias("step_name"), F.col("next.step").alias("next_step_name"),
                        (F.unix_micros("next.time") - F.unix_micros("at.time")).alias("micros"))


def session_next_steps(events: DataFrame, spec: FunnelSpec, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """How often each event leads to each other within a session, to how many users, and after what median time.

    ``next_step_name`` is null where the session ends. ``share`` is the part of
    all events of ``step_name``.
    """
    pair = ["step_name", "next_step_name"]
    moves = session_moves(events, spec, gap_seconds).withColumn("pair", F.struct(*pair)).checkpoint()
    # A user is one row per pair before users are counted, so a common pair is summed from parts.
    counts = moves.groupBy("pair", "user").agg(F.count(F.lit(1)).alias("n")).groupBy("pair").agg(
        F.sum("n").alias("moves"), F.count(F.lit(1)).alias("users"))
    medians = exact_lower_quantile(moves.where(F.col("micros").isNotNull()), "pair", "micros")
    # From here on there is one row per pair of names.
    found = counts.join(medians, "pair", "left")
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("pair.step_name"))
    return found.select("pair.*", "moves", "users", share.alias("share"),
                        (F.col("quantile") / F.lit(float(MICROS_PER_SECOND))).alias("median_seconds"))
