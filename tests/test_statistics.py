"""Significance test, bootstrap intervals, propensity scores and the markdown readout on built data."""

import math

import pytest
from pyspark.sql import functions as F

from funnelcast import FunnelSpec
from funnelcast.operators import bootstrap, cohorts, propensity
from funnelcast.operators.segments import SegmentScan

STEPS = ("a", "b")


def log(spark, groups):
    """groups: {device: (users, converters)} -> events; converters also have step b."""
    rows, i = [], 0
    for device, (n, x) in groups.items():
        for k in range(n):
            user = f"{device}-{k}"
            rows.append((i, user, "a", "2026-01-01T00:00:00", device))
            i += 1
            if k < x:
                rows.append((i, user, "b", "2026-01-01T00:01:00", device))
                i += 1
    return spark.createDataFrame(rows, "event_id long, user_id string, step_name string, timestamp string, device string")


def test_ztest_matches_hand_computation(spark):
    events = log(spark, {"desktop": (600, 300), "mobile": (400, 100)})
    spec = FunnelSpec(STEPS, attributes=("device",), min_segment_size=100)
    rows = {r.segment_value: r for r in cohorts.segment_significance_ztest(events, spec, ["device"], 100).collect()}
    x1, n1, x2, n2 = 300, 600, 100, 400
    p = (x1 + x2) / (n1 + n2)
    z = (x1 / n1 - x2 / n2) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
    assert rows["desktop"].z == pytest.approx(z)
    assert rows["desktop"].p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))
    assert rows["desktop"].adjusted_p == pytest.approx(min(1.0, 2 * math.erfc(abs(z) / math.sqrt(2))))
    assert rows["desktop"].significant and rows["mobile"].significant


def test_bootstrap_interval_brackets_the_gap(spark):
    events = log(spark, {"desktop": (600, 300), "mobile": (400, 100)})
    spec = FunnelSpec(STEPS, attributes=("device",), min_segment_size=100, min_conversion_delta=0.04)
    rows = {r.segment_value: r for r in bootstrap.bootstrap_delta_intervals(SegmentScan(events, spec), 100).collect()}
    for value, row in rows.items():
        assert row.replicates == 100
        assert row.ci_low <= row.end_to_end_delta_pp <= row.ci_high
    # Standard error of the desktop gap: roughly the binomial error of its rate, scaled by the other group's share.
    assert 0.005 < rows["desktop"].std_error < 0.04
    again = {r.segment_value: r.ci_low for r in bootstrap.bootstrap_delta_intervals(
        SegmentScan(events.repartition(3), spec), 100).collect()}
    assert again == {k: r.ci_low for k, r in rows.items()}


def counted(spark, returns, value):
    """A function of one column that returns ``value`` of it, and the number of rows it was computed for."""
    calls = spark.sparkContext.accumulator(0)

    def call(x):
        calls.add(1)
        return value(x)

    return F.udf(call, returns), calls


def test_bootstrap_draws_a_weight_once_for_each_user_and_replicate(spark, monkeypatch):
    events = log(spark, {"desktop": (60, 30), "mobile": (40, 10)}).withColumn("country", F.col("device"))
    draw, calls = counted(spark, "double", lambda key: 0.5)
    monkeypatch.setattr(bootstrap, "uniform", lambda seed, key, purpose: draw(key))
    spec = FunnelSpec(STEPS, attributes=("device", "country"), min_segment_size=10, min_conversion_delta=0.04)
    rows = bootstrap.bootstrap_delta_intervals(SegmentScan(events, spec), 5).collect()
    assert len(rows) == 4 and all(r.ci_low == pytest.approx(r.end_to_end_delta_pp) for r in rows)
    assert calls.value == 100 * 5


def test_drill_down_reads_the_events_once(spark):
    events = log(spark, {"desktop": (60, 30), "mobile": (40, 10)})
    n = events.count()
    same, calls = counted(spark, "string", lambda device: device)
    events = events.withColumn("country", same("device"))
    spec = FunnelSpec(STEPS, attributes=("device", "country"))
    rows = cohorts.drill_down_segments(events, spec, ["device", "country"], 10, 0.04).collect()
    assert {(tuple(r.path), r.segment_n) for r in rows} == {
        ((f"{a}={d}",), m) for a in ("device", "country") for d, m in (("desktop", 60), ("mobile", 40))}
    assert calls.value == n


def test_poisson_weights_have_unit_mean(spark):
    from funnelcast.functions.seeded import uniform

    df = spark.range(50000).select(bootstrap.poisson_one(uniform(1, F.col("id"), "w")).alias("w"))
    mean, var = df.agg(F.avg("w"), F.var_samp("w")).collect()[0]
    assert mean == pytest.approx(1.0, abs=0.03) and var == pytest.approx(1.0, abs=0.05)


def test_propensity_scores_rank_converters_higher(spark):
    events = log(spark, {"desktop": (1500, 900), "mobile": (1500, 300)})
    spec = FunnelSpec(STEPS, attributes=("device",))
    scores = propensity.conversion_propensity(events, spec, ["device"]).collect()
    assert 0 < len(scores) < 3000
    by_device = {}
    for r in scores:
        by_device.setdefault(r.user_id.split("-")[0], set()).add(round(r.score, 6))
    assert max(by_device["mobile"]) < min(by_device["desktop"])
