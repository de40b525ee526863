"""Segment conversion beside what the segment's mix of other attributes would lead one to expect.

Mobile users may convert worse only because more of them come from a source that
converts badly. Each user is therefore compared with their peers: all users with
the same values of the other attributes. What remains is the segment's own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.operators import funnel as fn
from funnelcast.operators.segments import user_facts
from funnelcast.spec import FunnelSpec


def mix_adjusted_segment_deltas(events: DataFrame, spec: FunnelSpec, attributes: Sequence[str]) -> DataFrame:
    """Conversion of each segment, of all users, of the segment's peers, and what the segment adds to theirs.

    Attributes are first-touch values; null is a value of its own among the
    peers, but no segment. Segments have ``spec.min_segment_size`` first-step
    users or more. What a segment adds is rounded to 12 places, as later digits
    depend on the order of the sums.
    """
    facts = user_facts(events, spec, attributes).where(F.col(fn.flag(0)).cast("boolean"))
    names = [f"v{i}" for i in range(len(attributes))]
    # Users are needed only as counts per combination of values. Totals and segments both read these.
    cells = facts.groupBy(*[F.col(a).cast("string").alias(v) for a, v in zip(attributes, names)]).agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col(fn.flag(spec.n_steps - 1)).cast("boolean")).alias("converters")).checkpoint()
    overall = cells.agg((F.sum("converters") / F.sum("users")).alias("overall_conversion"))
    views = [F.struct(F.lit(a).alias("segment_column"), F.col(v).alias("segment_value"),
                      F.array(*[F.col(o) for o in names if o != v]).cast("array<string>").alias("others"))
             for a, v in zip(attributes, names)]
    peers = Window.partitionBy("segment_column", "others")
    expected = F.col("users") * F.sum("converters").over(peers) / F.sum("users").over(peers)
    segments = cells.select("users", "converters", F.inline(F.array(*views))).withColumn("expected", expected).where(
        "segment_value is not null").groupBy("segment_column", "segment_value").agg(
            F.sum("users").alias("segment_n"), F.sum("converters").alias("converters"), F.sum("expected").alias("expected"))
    conversion, expected = F.col("converters") / F.col("segment_n"), F.col("expected") / F.col("segment_n")
    return segments.where(F.col("segment_n") >= max(spec.min_segment_size, 1)).crossJoin(F.broadcast(overall)).select(
        "segment_column", "segment_value", "segment_n", conversion.alias("conversion"), "overall_conversion",
        expected.alias("expected_conversion"), F.round(conversion - expected, 12).alias("adjusted_delta"))
