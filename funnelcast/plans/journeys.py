"""Visits, the paths through them, and what moved conversion, over an event-analytics folder.

Steps and attributes are those of saved definition 1 (the standard checkout funnel).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.functions.times import utc_date
from funnelcast.operators import adjusted, change, sessions, shifts, survival
from funnelcast.plans.analysis import STANDARD_FUNNEL
from funnelcast.session import fresh_path
from funnelcast.sources import sinks
from funnelcast.sources.tables import definition, read_events


def write_sessions(visits: DataFrame, path: str) -> DataFrame:
    """Write visits partitioned by the UTC date on which they began, and read them back."""
    sinks.write_partitioned_by_date(visits.withColumn("session_date", utc_date("session_start")), path, "session_date")
    return visits.sparkSession.read.parquet(path)


def journey_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table of visits: begin, end, number of events, first, last and deepest funnel step of each."""
    visits = sessions.journey_sessions(read_events(spark, base_dir), definition(spark, base_dir, STANDARD_FUNNEL))
    return write_sessions(visits, fresh_path(spark, "sessions")).select(*visits.columns)


def session_next_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """What shoppers do right after each event within a visit, leaving included."""
    return sessions.session_next_steps(read_events(spark, base_dir), definition(spark, base_dir, STANDARD_FUNNEL))


def conversion_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each week's change in conversion, split by attribute value into a different mix and different conversion."""
    events, spec = read_events(spark, base_dir), definition(spark, base_dir, STANDARD_FUNNEL)
    return change.conversion_change_drivers(events, spec, spec.resolve_attributes(events))


def conversion_time_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of shoppers who have purchased within each time since entering, open journeys included."""
    return survival.conversion_time_curve(read_events(spark, base_dir), definition(spark, base_dir, STANDARD_FUNNEL))


def mix_adjusted_segment_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a segment converts differently by itself, or only through its shoppers' other attributes."""
    events, spec = read_events(spark, base_dir), definition(spark, base_dir, STANDARD_FUNNEL)
    return adjusted.mix_adjusted_segment_deltas(events, spec, spec.resolve_attributes(events))


def conversion_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The days on which conversion moved to a new level, for all shoppers and for each segment."""
    events, spec = read_events(spark, base_dir), definition(spark, base_dir, STANDARD_FUNNEL)
    return shifts.conversion_level_shifts(events, spec, spec.resolve_attributes(events))
