"""Data-quality, timing, cohort and profile jobs over an event-analytics folder.

Each job takes a Spark session and the folder holding the Parquet tables and
returns a DataFrame. Unless stated otherwise the steps and attributes are
those of saved definition 1 (the standard checkout funnel).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.operators import cohorts as co
from funnelcast.operators import definitions as df_
from funnelcast.operators import events as ev
from funnelcast.operators import profiles as pr
from funnelcast.operators import quality as qa
from funnelcast.operators import timing as tm
from funnelcast.plans.analysis import STANDARD_FUNNEL
from funnelcast.session import fresh_path
from funnelcast.sources.tables import definition, read_definitions, read_events, read_profiles

FIRST_TOUCH_ATTRIBUTES = ["device", "acquisition_source", "country_code", "signup_week"]


def _load(spark: SparkSession, base_dir: str, funnel_id: int = STANDARD_FUNNEL):
    events = read_events(spark, base_dir)
    spec = definition(spark, base_dir, funnel_id)
    return events, spec, list(spec.resolve_attributes(events))


def parse_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's client time text, the parsed UTC instant and ok / missing / invalid."""
    return ev.parse_event_times(read_events(spark, base_dir))


def clean_events_to(events: DataFrame, spec, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write analysis-ready events and the quarantined event ids, and read the clean table back."""
    clean, quarantine = ev.split_clean_events(events, spec)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    clean.write.mode("overwrite").parquet(clean_path)
    return events.sparkSession.read.parquet(clean_path)


def clean_events(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, _ = _load(spark, base_dir)
    root = fresh_path(spark, "clean-events")
    return clean_events_to(events, spec, f"{root}/events", f"{root}/quarantine")


def event_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, attrs = _load(spark, base_dir)
    return qa.event_quality_report(events, spec, attrs)


def step_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, _ = _load(spark, base_dir)
    return qa.step_name_variants(events, spec)


def attribute_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, attrs = _load(spark, base_dir)
    return qa.attribute_value_profile(events, spec, attrs)


def attribute_drift_users(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, attrs = _load(spark, base_dir)
    return qa.attribute_drift_users(events, spec, attrs)


def first_touch_outside_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, _ = _load(spark, base_dir)
    return qa.first_touch_outside_funnel(events, spec)


def out_of_order_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, _ = _load(spark, base_dir)
    return qa.out_of_order_reach(events, spec)


def repeated_step_events(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, _ = _load(spark, base_dir)
    return qa.repeated_step_events(events, spec)


def late_events_report(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, _ = _load(spark, base_dir)
    return qa.late_events_report(events, spec)


def heavy_users_top(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, _ = _load(spark, base_dir)
    return qa.heavy_users_top(events, spec, 10)


def validate_funnel_definitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return df_.validate_funnel_definitions(read_definitions(spark, base_dir), read_events(spark, base_dir))


def funnel_definitions_batch_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    return df_.batch_step_tables(read_definitions(spark, base_dir), read_events(spark, base_dir))


def step_reach_by_event_date(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, _ = _load(spark, base_dir)
    return tm.step_reach_by_event_date(events, spec)


def user_day_funnel_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, _ = _load(spark, base_dir)
    return tm.user_day_funnel_steps(events, spec)


def daily_entrants_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, _ = _load(spark, base_dir)
    return tm.daily_entrants_conversion(events, spec)


def weekly_funnel_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, _ = _load(spark, base_dir)
    return tm.weekly_funnel_comparison(events, spec)


def divergence_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Divergence inside each weekly entry cohort, segments gated at 200 first-step users."""
    events, spec, attrs = _load(spark, base_dir)
    return co.divergence_by_week(events, spec, attrs, 200, spec.min_conversion_delta)


def step_time_to_next(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, _ = _load(spark, base_dir)
    return tm.step_time_to_next(events, spec)


def step_latency_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, _ = _load(spark, base_dir)
    return tm.step_latency_quantiles_approx(events, spec)


def ordered_funnel_window(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, _ = _load(spark, base_dir)
    return tm.ordered_funnel_window(events, spec)


def approx_step_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, _ = _load(spark, base_dir)
    return tm.approx_step_reach(events, spec)


def approx_segment_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, attrs = _load(spark, base_dir)
    return co.approx_segment_sizes(events, spec, attrs)


def segment_pair_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, attrs = _load(spark, base_dir)
    return co.segment_pair_deltas(events, spec, attrs, spec.min_segment_size)


def segment_significance_ztest(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, attrs = _load(spark, base_dir)
    return co.segment_significance_ztest(events, spec, attrs, spec.min_segment_size)


def drill_down_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, attrs = _load(spark, base_dir)
    return co.drill_down_segments(events, spec, attrs, spec.min_segment_size, spec.min_conversion_delta)


def funnel_by_profile_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, _ = _load(spark, base_dir)
    return pr.funnel_by_profile_segment(events, read_profiles(spark, base_dir), spec, pr.PROFILE_ATTRIBUTES, 200)


def profile_event_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    events, spec, _ = _load(spark, base_dir)
    return pr.profile_event_mismatch(events, read_profiles(spark, base_dir), spec, FIRST_TOUCH_ATTRIBUTES)


def conversion_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out users' modelled chance of reaching the last step from first-touch attributes."""
    from funnelcast.operators import propensity

    events, spec, _ = _load(spark, base_dir)
    return propensity.conversion_propensity(events, spec, FIRST_TOUCH_ATTRIBUTES).select(spec.user_col, "score")


def bootstrap_delta_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """95% Poisson-bootstrap intervals (200 replicates) of each divergent segment's end-to-end gap."""
    from funnelcast.operators import bootstrap
    from funnelcast.operators.segments import SegmentScan

    events, spec, attrs = _load(spark, base_dir)
    return bootstrap.bootstrap_delta_intervals(SegmentScan(events, spec, attrs))


def time_to_convert(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long converters take from entering the standard funnel to its last step."""
    events, spec, _ = _load(spark, base_dir)
    return tm.time_to_convert(events, spec)
