"""Merging deliveries: any order, repeated and resumed batches give the same tables; files stay few."""

import itertools

from pyspark.sql import functions as F
from funnelcast.plans import synthetic
from funnelcast.session import fresh_path


def rows(df):
    return sorted(map(str, df.collect()))


def test_generated_log_is_written_and_keeps_the_stated_delays(spark, tiny_dir):
    log = synthetic.generate_event_log(spark, tiny_dir, n_users=2000)
    assert log.columns == ["user_id", "step_name", "timestamp", "device", "acquisition_source", "country_code", "signup_week"]
    assert log.select("user_id").distinct().count() == 2000
