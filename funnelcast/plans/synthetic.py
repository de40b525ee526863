"""Synthetic-data jobs: seeded profiles, planted probabilities, generated journeys.

``generate_event_log`` and ``planted_effect_recovery`` generate a seeded
synthetic log with as many users as the folder's event table has shoppers,
and at least 50,000 (the default size), so a load test grows with the data
it stands in for; they take the column layout and the analysis settings from
the folder's tables. The other jobs derive their shoppers from the folder's
``user_profiles`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.operators import divergence as dv
from funnelcast.operators import profiles as pr
from funnelcast.operators import synth
from funnelcast.operators.segments import SegmentScan
from funnelcast.session import fresh_path
from funnelcast.sources import sinks
from funnelcast.sources.tables import definition, read_events, read_profiles


def assign_user_profiles(spark: SparkSession, base_dir: str, seed: int = synth.DEFAULT_SEED) -> DataFrame:
    """Seeded weighted attributes for every distinct user id of the profiles table."""
    return synth.assign_user_profiles(read_profiles(spark, base_dir), "user_id", seed)


def _current_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.current_user_profiles(read_profiles(spark, base_dir))


def score_step_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planted probability of each later step of definition 1 for every current profile."""
    spec = definition(spark, base_dir, 1)
    return synth.score_step_probabilities(_current_profiles(spark, base_dir), list(spec.steps))


def generate_funnel_events(spark: SparkSession, base_dir: str, seed: int = synth.DEFAULT_SEED) -> DataFrame:
    """Timed journeys through definition 1's steps for every current profile."""
    spec = definition(spark, base_dir, 1)
    return synth.journeys(_current_profiles(spark, base_dir), list(spec.steps), seed)


def write_generated_log(spark: SparkSession, path: str, n_users: int = synth.DEFAULT_USERS,
                        seed: int = synth.DEFAULT_SEED, schema=None) -> DataFrame:
    """Generate the synthetic log, write it as a CSV folder (replacing it) and read it back."""
    log = synth.generate_event_log(spark, n_users, seed)
    sinks.write_events_csv(log, path)
    return sinks.read_events_csv(spark, path, schema or log.schema)


def generate_event_log(spark: SparkSession, base_dir: str, n_users: int = synth.DEFAULT_USERS,
                       seed: int = synth.DEFAULT_SEED) -> DataFrame:
    """The generate-data job: synthetic events written as a CSV folder with the event table's column types."""
    events = read_events(spark, base_dir)
    layout = events.select("user_id", "step_name", "timestamp", "device", "acquisition_source",
                           "country_code", "signup_week").schema
    return write_generated_log(spark, fresh_path(spark, "generated-log"), n_users, seed, layout)


def planted_effect_recovery(spark: SparkSession, base_dir: str, n_users: int = synth.DEFAULT_USERS,
                            seed: int = synth.DEFAULT_SEED) -> DataFrame:
    """Divergence scan over the synthetic log with definition 1's attributes and thresholds."""
    settings = definition(spark, base_dir, 1)
    spec = settings.with_(steps=tuple(synth.GENERATED_STEPS), tiebreak_col=None)
    log = synth.generate_event_log(spark, n_users, seed)
    scan = SegmentScan(log, spec)
    return dv.divergent_segments_with_top_step(scan).select(
        "rank", "segment_column", "segment_value", "end_to_end_delta_pp", "top_step").orderBy("rank")
