"""Funnel, segment and divergence jobs over an event-analytics folder.

Each job takes a Spark session and the folder holding the Parquet tables
(``journey_events``, ``funnel_definitions``, ...), reads the saved funnel
definition it analyses, and returns a DataFrame. Definition 1 is the
standard six-step checkout funnel over four attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.operators import divergence as dv
from funnelcast.operators import events as ev
from funnelcast.operators import findings as fd
from funnelcast.operators import funnel as fn
from funnelcast.operators import segments as sg
from funnelcast.session import fresh_path
from funnelcast.sources import csv_lines
from funnelcast.sources.tables import definition, read_events, read_raw_lines
from funnelcast.spec import FunnelSpec

STANDARD_FUNNEL = 1


def _events_and_spec(spark: SparkSession, base_dir: str, funnel_id: int = STANDARD_FUNNEL, **overrides):
    return read_events(spark, base_dir), definition(spark, base_dir, funnel_id, **overrides)


def _scan_for(spark: SparkSession, base_dir: str, funnel_id: int = STANDARD_FUNNEL, **overrides):
    events, spec = _events_and_spec(spark, base_dir, funnel_id, **overrides)
    return events, sg.SegmentScan(events, spec)


def user_step_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, whether they ever had an event of each step of the standard funnel."""
    return fn.user_step_flags(*_events_and_spec(spark, base_dir))


def step_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users per step of the standard funnel."""
    return fn.step_reach(*_events_and_spec(spark, base_dir))


def step_continuation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who reached each non-terminal step and the next one."""
    return fn.step_continuation(*_events_and_spec(spark, base_dir))


def funnel_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The overall step table of the standard funnel."""
    return fn.funnel_steps(*_events_and_spec(spark, base_dir))


def funnel_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users at the first step and end-to-end conversion; fails when nobody entered."""
    return fn.funnel_summary(*_events_and_spec(spark, base_dir))


def biggest_drop_off(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec = _events_and_spec(spark, base_dir)
    return fn.biggest_drop_off(fn.funnel_steps(events, spec), spec).select(*fn.STEP_COLUMNS)


def high_drop_off_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec = _events_and_spec(spark, base_dir)
    return fn.high_drop_off_steps(fn.funnel_steps(events, spec), spec).select(
        "step_index", "step_name", "drop_off", "is_biggest")


def step_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw event rows per step beside the table's row count."""
    return fn.step_event_counts(*_events_and_spec(spark, base_dir))


def select_event_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Definition 3 requests a missing column and a repeated one; both are handled quietly."""
    events, spec = _events_and_spec(spark, base_dir, 3)
    return ev.select_event_columns(events, spec)


def first_touch_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec = _events_and_spec(spark, base_dir)
    return sg.first_touch_attributes(events, spec, ["device", "acquisition_source", "country_code", "signup_week"])


def tag_events_with_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec = _events_and_spec(spark, base_dir)
    return sg.tag_events_with_segment(events, spec, "device").select(
        "event_id", spec.user_col, spec.step_col, "device", "segment_value")


def segment_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    _, scan = _scan_for(spark, base_dir)
    return scan.segment_sizes()


def funnel_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step tables of the device segments with at least 200 first-step users."""
    events, spec = _events_and_spec(spark, base_dir)
    return sg.funnel_by_segment(events, spec, "device", min_size=200)


def small_segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec = _events_and_spec(spark, base_dir)
    return sg.small_segment_counts(events, spec)


def segment_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    _, scan = _scan_for(spark, base_dir)
    return dv.segment_deltas(scan)


def divergent_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    _, scan = _scan_for(spark, base_dir)
    return dv.divergent_segments(scan)


def divergent_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    _, scan = _scan_for(spark, base_dir)
    return dv.divergent_steps(scan).select(*dv.STEP_DIVERGENCE_COLUMNS)


def funnel_summary_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    _, scan = _scan_for(spark, base_dir)
    return scan.summary_by_segment()


def biggest_drop_off_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    _, scan = _scan_for(spark, base_dir)
    steps = scan.segment_steps()
    return fn.biggest_drop_off(steps, scan.spec, sg.SEGMENT_KEYS).select(
        "segment_column", "segment_value", "step_index", "step_name", "drop_off")


def high_drop_off_steps_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    _, scan = _scan_for(spark, base_dir)
    steps = scan.segment_steps()
    return fn.high_drop_off_steps(steps, scan.spec, sg.SEGMENT_KEYS).select(
        "segment_column", "segment_value", "step_index", "step_name", "drop_off", "is_biggest")


def segment_funnels_all_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Definition 10: every segment of five attributes, one high-cardinality, gated at 10."""
    _, scan = _scan_for(spark, base_dir, 10)
    return scan.segment_steps().select(
        "segment_column", "segment_value", "step_index", "step_name", "users_reached", "users_continued",
        "step_conversion", "drop_off", "total_users", "end_to_end_conversion")


def segment_step_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    _, scan = _scan_for(spark, base_dir)
    return dv.segment_step_deltas(scan)


def analyze_findings(spark: SparkSession, base_dir: str, funnel_id: int = STANDARD_FUNNEL) -> DataFrame:
    """The nested findings record of one saved funnel definition."""
    events, scan = _scan_for(spark, base_dir, funnel_id)
    return fd.build_findings(events, scan)


def write_findings_json(findings: DataFrame, path: str) -> DataFrame:
    """Write the findings document to ``path`` (replacing it) and read it back.

    The document is a single row, so it is written as one text part.
    """
    fd.findings_json(findings).coalesce(1).write.mode("overwrite").text(path)
    spark = findings.sparkSession
    return spark.read.text(path, wholetext=True).select(F.regexp_replace("value", "\n$", "").alias("document"))


def sink_findings_json(spark: SparkSession, base_dir: str, funnel_id: int = STANDARD_FUNNEL) -> DataFrame:
    """Findings of the standard funnel as a JSON document written to the work folder."""
    return write_findings_json(analyze_findings(spark, base_dir, funnel_id), fresh_path(spark, "findings-json"))


def diagnosis_report(spark: SparkSession, base_dir: str, funnel_id: int = STANDARD_FUNNEL) -> DataFrame:
    """The markdown readout of the standard funnel's findings."""
    return fd.diagnosis_markdown(analyze_findings(spark, base_dir, funnel_id))


def analyze_csv_lines(lines: DataFrame, spec: FunnelSpec, json_path: str) -> DataFrame:
    """From the lines of event CSV files to the segments that convert differently, by every attribute in their headers.

    ``lines`` has ``file_name``, ``line_no`` and ``line``. All columns but user,
    step and time are attributes, in the order of their names; those of ``spec``
    are not used. The whole findings document is written to ``json_path``. The
    job fails when no user reaches the first step.
    """
    parsed = csv_lines.scan_events_csv(lines).where(F.col(spec.user_col).isNotNull()).withColumn(
        "__line", F.struct("file_name", "line_no"))
    # Parsing is the costly part, and two passes over the events follow.
    events = parsed.drop("file_name", "line_no").checkpoint()
    attributes = sorted(set(events.columns) - {spec.user_col, spec.step_col, spec.time_col, "event_time", "__line"})
    timed = spec.with_(time_col="event_time", tiebreak_col="__line", attributes=tuple(attributes))
    findings = fd.build_findings(events, sg.SegmentScan(events, timed)).checkpoint()
    write_findings_json(findings, json_path)
    segments = findings.select(F.posexplode("divergent_segments").alias("at", "s"))
    return segments.select(
        (F.col("at") + 1).alias("rank"), *[f"s.{c}" for c in dv.DIVERGENT_COLUMNS if c != "rank"],
        F.transform("s.divergent_steps", lambda step: step["step_name"]).alias("divergent_steps"))


def analyze_csv_folder(spark: SparkSession, path: str, spec: FunnelSpec, json_path: str) -> DataFrame:
    """``analyze_csv_lines`` for the event CSV files under ``path``."""
    return analyze_csv_lines(csv_lines.read_csv_export_files(spark, path), spec, json_path)


def analyze_event_csv_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Divergent segments of the exported event files, over every attribute column that they carry."""
    return analyze_csv_lines(read_raw_lines(spark, base_dir), definition(spark, base_dir, STANDARD_FUNNEL),
                             fresh_path(spark, "csv-findings"))
