"""Segments: first-touch attributes, segment sizes and per-segment funnels.

A user's segment for an attribute is the value on their first-touch row: the
row with the earliest parsed event time over *all* their events (funnel
steps or not); rows without a time come after timed rows, and equal times go
to the smallest event id. The value is taken as stored (a later non-null
value never fills a null) and compared as text, so ``Mobile`` and ``mobile``
are different segments and null means no segment.

Plan shape: events are shuffled once by user. One aggregation computes the
step flags and the first-touch row (``min`` over a struct whose leading
fields are the ordering keys); it has a partial phase, so a very active user
is collapsed before the shuffle. Users are then expanded into one row per
analysed attribute plus one ``overall`` row (attribute index -1), and a
second, small aggregation by segment counts reached and continued users for
every attribute at once (grouping sets without crossing attributes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.rates import ratio_or_zero
from funnelcast.functions.times import event_time_of
from funnelcast.operators import funnel as fn
from funnelcast.spec import DEFAULT_SMALL_SEGMENT_THRESHOLD, FunnelSpec

SEGMENT_KEYS = ["__attr_index", "segment_column", "segment_value"]
OVERALL_INDEX = -1


def _attr(i: int) -> str:
    return f"__a{i}"


def first_touch_order(time: Column, tiebreak: Column | None) -> list[Column]:
    """Ordering fields of the first-touch row: timed rows first, then time, then tie-break."""
    fields = [time.isNull().alias("__untimed"), time.alias("__time")]
    if tiebreak is not None:
        fields.append(tiebreak.alias("__tiebreak"))
    return fields


def user_facts(events: DataFrame, spec: FunnelSpec, attributes: Sequence[str] | None = None,
               with_flags: bool = True, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per non-null user: step flags, first-touch step, time and attributes.

    Output columns: user, __r0..__rN (when ``with_flags``), first_step_name,
    first_event_time, then one column per attribute under its own name.
    """
    attributes = list(spec.resolve_attributes(events) if attributes is None else attributes)
    tiebreak = F.col(spec.tiebreak_col) if spec.tiebreak_col and spec.tiebreak_col in events.columns else None
    # The parsed time is projected once per row, before the aggregation uses it twice.
    timed = fn.non_null_users(events, spec).withColumn("__event_time", event_time_of(events, spec.time_col))
    time = F.col("__event_time")
    payload = [F.col(spec.step_col).alias("__step")] + [F.col(a).alias(_attr(i)) for i, a in enumerate(attributes)]
    first = F.min(F.struct(*first_touch_order(time, tiebreak), *payload)).alias("__first")
    extra = extra or {}
    aggs = (fn.flag_aggregates(spec) if with_flags else []) + [first] + [c.alias(k) for k, c in extra.items()]
    per_user = timed.groupBy(spec.user_col).agg(*aggs)
    flags = [fn.flag(i) for i in range(spec.n_steps)] if with_flags else []
    return per_user.select(
        spec.user_col,
        *flags,
        F.col("__first.__step").alias("first_step_name"),
        F.col("__first.__time").alias("first_event_time"),
        *[F.col(f"__first.{_attr(i)}").alias(a) for i, a in enumerate(attributes)],
        *extra.keys(),
    )


def first_touch_attributes(events: DataFrame, spec: FunnelSpec,
                           attributes: Sequence[str] | None = None) -> DataFrame:
    """Each user's step, time and attribute values on their earliest event."""
    return user_facts(events, spec, attributes, with_flags=False)


def tag_events_with_segment(events: DataFrame, spec: FunnelSpec, attribute: str) -> DataFrame:
    """Every event of a non-null user with its user's first-touch ``attribute`` value.

    The first-touch table has one row per user and grows with the data, so it
    is joined by shuffle, not broadcast. A placeholder user id holding a large
    share of all events makes one join partition hot; adaptive execution's
    skew-join handling splits that partition (the other side holds one row
    per user), so no task receives the whole hot key.
    """
    first = first_touch_attributes(events, spec, [attribute]).select(
        F.col(spec.user_col).alias("__ft_user"), F.col(attribute).alias("segment_value")
    )
    base = fn.non_null_users(events, spec)
    return base.join(first, base[spec.user_col] == first["__ft_user"], "left").drop("__ft_user")


def segment_memberships(facts: DataFrame, spec: FunnelSpec, attributes: Sequence[str],
                        include_overall: bool = True, extra_cols: Sequence[str] = ()) -> DataFrame:
    """One row per user and non-null segment value of each attribute.

    Values become text (Spark's cast: ``1`` for an integer). With
    ``include_overall`` each user also gets one row with attribute index -1,
    so the population and every segment aggregate in the same pass.
    """
    entries = []
    if include_overall:
        entries.append(F.struct(
            F.lit(OVERALL_INDEX).alias("__attr_index"),
            F.lit(None).cast("string").alias("segment_column"),
            F.lit(None).cast("string").alias("segment_value"),
        ))
    for i, a in enumerate(attributes):
        entries.append(F.struct(
            F.lit(i).alias("__attr_index"),
            F.lit(a).alias("segment_column"),
            F.col(a).cast("string").alias("segment_value"),
        ))
    flags = [fn.flag(i) for i in range(spec.n_steps)]
    exploded = facts.select(spec.user_col, *flags, *extra_cols, F.inline(F.array(*entries)))
    return exploded.where(
        (F.col("__attr_index") == F.lit(OVERALL_INDEX)) | F.col("segment_value").isNotNull()
    )


def segment_counts(facts: DataFrame, spec: FunnelSpec, attributes: Sequence[str],
                   include_overall: bool = True) -> DataFrame:
    """Wide reached/continued counts per (attribute, value), plus the overall row."""
    members = segment_memberships(facts, spec, attributes, include_overall)
    return fn.funnel_counts(members, spec, SEGMENT_KEYS)


def gate(counts: DataFrame, min_size: int, keep_overall: bool = False) -> DataFrame:
    """Keep segments with at least max(min_size, 1) first-step users."""
    threshold = max(int(min_size), 1)
    kept = (F.col("__attr_index") >= 0) & (F.col(fn.reached(0)) >= F.lit(threshold))
    if keep_overall:
        kept = kept | (F.col("__attr_index") == F.lit(OVERALL_INDEX))
    return counts.where(kept)


def with_segment_totals(counts: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Adds total_users (first-step users) and end_to_end_conversion."""
    return counts.withColumn("total_users", F.col(fn.reached(0))).withColumn(
        "end_to_end_conversion", fn.end_to_end(spec)
    )


class SegmentScan:
    """Shared plan of a segment analysis: user facts and segment counts.

    Every per-segment output derives from ``counts``; when several outputs
    are combined in one job, Spark reuses the same shuffle for all of them.
    """

    def __init__(self, events: DataFrame, spec: FunnelSpec, attributes: Sequence[str] | None = None,
                 min_size: int | None = None, facts: DataFrame | None = None):
        self.spec = spec
        self.attributes = list(spec.resolve_attributes(events) if attributes is None else attributes)
        self.min_size = spec.min_segment_size if min_size is None else int(min_size)
        self.facts = facts if facts is not None else user_facts(events, spec, self.attributes)
        self.counts = segment_counts(self.facts, spec, self.attributes)

    def materialize(self, facts: bool = False) -> "SegmentScan":
        """Checkpoint the segment counts (and optionally the per-user facts) to the shared folder.

        For jobs that derive several outputs from one scan: every output then
        reads the checkpointed rows instead of re-running the user
        aggregation once per output.
        """
        from funnelcast.session import work_root

        work_root(self.facts.sparkSession)
        if facts:
            self.facts = self.facts.checkpoint(eager=True)
            self.counts = segment_counts(self.facts, self.spec, self.attributes)
        self.counts = self.counts.checkpoint(eager=True)
        return self

    @property
    def overall(self) -> DataFrame:
        """The single population row (attribute index -1)."""
        return self.counts.where(F.col("__attr_index") == F.lit(OVERALL_INDEX))

    @property
    def gated(self) -> DataFrame:
        return gate(self.counts, self.min_size)

    def segment_sizes(self) -> DataFrame:
        return self.gated.select("segment_column", "segment_value",
                                 F.col(fn.reached(0)).alias("segment_n"))

    def segment_steps(self) -> DataFrame:
        """Step table of every gated segment with its total and end-to-end rate."""
        counts = with_segment_totals(self.gated, self.spec)
        rows = fn.step_rows(counts, self.spec, SEGMENT_KEYS, keep=["total_users", "end_to_end_conversion"])
        return rows

    def summary_by_segment(self) -> DataFrame:
        return with_segment_totals(self.gated, self.spec).select(
            "segment_column", "segment_value", "total_users", "end_to_end_conversion"
        )


def segment_sizes(events: DataFrame, spec: FunnelSpec, attributes: Sequence[str] | None = None,
                  min_size: int | None = None) -> DataFrame:
    return SegmentScan(events, spec, attributes, min_size).segment_sizes()


def funnel_by_segment(events: DataFrame, spec: FunnelSpec, attribute: str,
                      min_size: int | None = None) -> DataFrame:
    """Full step table for every large-enough first-touch segment of one attribute."""
    scan = SegmentScan(events, spec, [attribute], min_size)
    return scan.segment_steps().select(
        "segment_value", "step_index", "step_name", "users_reached", "users_continued",
        "step_conversion", "drop_off", "total_users", "end_to_end_conversion",
    )


def small_segment_counts(events: DataFrame, spec: FunnelSpec, attributes: Sequence[str] | None = None,
                         threshold: int = DEFAULT_SMALL_SEGMENT_THRESHOLD) -> DataFrame:
    """Per attribute, how many values have fewer than ``threshold`` first-step users.

    Values come from the first-step rows themselves (not first touch), so a
    user may count under several values. Attributes with no small value get 0.
    Plan: distinct (attribute, value, user) triples, counted per value, then
    per attribute; the attribute list is a literal frame joined on the left
    to keep zeros.
    """
    attributes = list(spec.resolve_attributes(events) if attributes is None else attributes)
    spark = events.sparkSession
    attr_list = spark.createDataFrame(
        [(i, a) for i, a in enumerate(attributes)], "__attr_index int, attribute string"
    )
    if not attributes:
        return attr_list.select("attribute", F.lit(0).cast("bigint").alias("small_count"))
    first_rows = fn.non_null_users(events, spec).where(F.col(spec.step_col) == F.lit(spec.first_step))
    pairs = first_rows.select(
        spec.user_col,
        F.inline(F.array(*[
            F.struct(F.lit(i).alias("__attr_index"), F.col(a).cast("string").alias("value"))
            for i, a in enumerate(attributes)
        ])),
    ).where(F.col("value").isNotNull())
    per_value = pairs.groupBy("__attr_index", "value").agg(F.count_distinct(spec.user_col).alias("n"))
    per_attr = per_value.groupBy("__attr_index").agg(
        F.count_if(F.col("n") < F.lit(int(threshold))).alias("small_count")
    )
    return (
        attr_list.join(F.broadcast(per_attr), "__attr_index", "left")
        .select("attribute", F.coalesce(F.col("small_count"), F.lit(0)).cast("bigint").alias("small_count"))
    )


def segment_step_conversions(counts: DataFrame, spec: FunnelSpec) -> list[Column]:
    """Conversion of each non-terminal step from wide counts, as columns __conv_i."""
    return [ratio_or_zero(fn.continued(i), fn.reached(i)).alias(f"__conv{i}") for i in range(spec.n_steps - 1)]
