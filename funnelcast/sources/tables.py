"""Reading the Parquet tables of an event-analytics folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.spec import FunnelSpec, load_definition


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "journey_events")


def read_definitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "funnel_definitions")


def read_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_profiles")


def read_raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_event_lines")


def definition(spark: SparkSession, base_dir: str, funnel_id: int, **overrides) -> FunnelSpec:
    """The saved funnel definition ``funnel_id`` as a FunnelSpec."""
    return load_definition(read_definitions(spark, base_dir), funnel_id, **overrides)
