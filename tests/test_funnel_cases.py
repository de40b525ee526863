"""Funnel, segment and divergence semantics on small hand-built event logs."""

import pytest
from pyspark.sql import functions as F

from funnelcast import FunnelSpec
from funnelcast.operators import funnel as fn
from funnelcast.operators import segments as sg

STEPS = ("open_app", "start_trial", "invite_team", "subscribe")
SCHEMA = "user_id string, step_name string, timestamp string, plan string"


def log(spark, *groups):
    """An event log of ``groups``: (plan, number of users, steps that each of them has)."""
    rows = [(f"{plan}-{g}-{i}", step, f"2026-03-{10 + k:02d}T08:30:00", plan)
            for g, (plan, n, steps) in enumerate(groups) for i in range(n) for k, step in enumerate(steps)]
    return spark.createDataFrame(rows, SCHEMA)


def test_a_skipped_step_counts_as_reached_only_where_it_happened(spark):
    events = log(spark, ("solo", 4, STEPS), ("solo", 3, (STEPS[0], STEPS[2])), ("solo", 1, STEPS[1:2]))
    rows = fn.funnel_steps(events, FunnelSpec(STEPS)).orderBy("step_index").collect()
    assert [(r.users_reached, r.users_continued) for r in rows] == [(7, 4), (5, 4), (7, 4), (4, 4)]
    assert rows[2].drop_off == pytest.approx(3 / 7)


def test_the_highest_rate_wins_over_the_most_users_lost(spark):
    events = log(spark, ("solo", 50, STEPS[:1]), ("solo", 60, STEPS[:2]), ("solo", 6, STEPS[:3]), ("solo", 2, STEPS))
    spec = FunnelSpec(STEPS)
    assert fn.biggest_drop_off(fn.funnel_steps(events, spec), spec).collect()[0].step_name == "start_trial"


def test_a_log_without_entrants_is_an_error(spark):
    with pytest.raises(Exception, match="Nobody entered the funnel"):
        fn.funnel_summary(log(spark, ("solo", 2, STEPS[1:])), FunnelSpec(STEPS)).collect()


@pytest.mark.parametrize("steps", [(), None, ("open_app", "subscribe", "open_app")])
def test_step_lists_without_a_funnel_are_errors(steps):
    with pytest.raises(ValueError):
        FunnelSpec(steps)


def test_segments_at_the_gate_stay_and_smaller_ones_go(spark):
    events = log(spark, ("team", 7, STEPS[:2]), ("solo", 6, STEPS), ("edu", 9, STEPS[1:]))
    rows = sg.funnel_by_segment(events, FunnelSpec(STEPS), "plan", min_size=7).collect()
    assert {r.segment_value for r in rows} == {"team"}


THREE = ("step_1", "step_2", "step_3")
TIMES = dict(zip(THREE, ("2026-03-01T09:00:00", "2026-03-01T09:05:00", "2026-03-01T09:20:00")))


def journeys(spark, users):
    """users: {user_id: (n_steps, device)} -> events of the first n of three steps."""
    rows = [(u, s, TIMES[s], d) for u, (n, d) in users.items() for s in THREE[:n]]
    return spark.createDataFrame(rows, "user_id string, step_name string, timestamp string, device string")


def steps_of(df):
    return [tuple(r) for r in df.orderBy("step_index").select(
        "users_reached", "users_continued", "step_conversion", "drop_off").collect()]


# Made-up messy log: repeats, attribute changes, first touch outside the
# funnel, a null first touch, skipped steps and reversed order.
MESSY = [
    ("u1", "a", 1, "mobile"), ("u1", "a", 2, "desktop"), ("u1", "b", 3, "desktop"), ("u1", "c", 4, "desktop"),
    ("u2", "other", 0, "tablet"), ("u2", "a", 1, "desktop"),
    ("u3", "a", 1, None), ("u3", "b", 2, "mobile"),
    ("u4", "c", 1, "mobile"), ("u5", "c", 1, "mobile"), ("u6", "c", 1, "mobile"),
    ("u7", "c", 1, "mobile"), ("u7", "b", 2, "mobile"), ("u7", "a", 3, "mobile"),
]


@pytest.fixture()
def messy(spark):
    rows = [(i, u, s, f"2026-01-01T00:{m:02d}:00", d) for i, (u, s, m, d) in enumerate(MESSY)]
    return spark.createDataFrame(rows, "event_id long, user_id string, step_name string, timestamp string, device string")


def test_messy_overall(messy):
    spec = FunnelSpec(("a", "b", "c"), attributes=("device",), min_segment_size=1)
    rows = steps_of(fn.funnel_steps(messy, spec))
    assert [r[0] for r in rows] == [4, 3, 5]
    assert [r[1] for r in rows] == [3, 2, 5]
    assert fn.funnel_summary(messy, spec).collect()[0].end_to_end_conversion == pytest.approx(1.25)


def test_messy_segments_use_first_touch(messy):
    spec = FunnelSpec(("a", "b", "c"), attributes=("device",), min_segment_size=1)
    scan = sg.SegmentScan(messy, spec)
    steps = scan.segment_steps().orderBy("segment_value", "step_index").collect()
    got = {}
    for r in steps:
        got.setdefault(r.segment_value, []).append((r.users_reached, r.users_continued))
    assert got == {"mobile": [(2, 2), (2, 2), (5, 5)], "tablet": [(1, 0), (0, 0), (0, 0)]}
    e2e = {r.segment_value: r.end_to_end_conversion for r in scan.summary_by_segment().collect()}
    assert e2e == {"mobile": pytest.approx(2.5), "tablet": 0.0}


def test_messy_size_gate_and_small_counts(messy):
    spec = FunnelSpec(("a", "b", "c"), attributes=("device",), min_segment_size=2)
    sizes = {r.segment_value for r in sg.segment_sizes(messy, spec).collect()}
    assert sizes == {"mobile"}
    small = sg.small_segment_counts(messy, spec, threshold=2).collect()
    assert [(r.attribute, r.small_count) for r in small] == [("device", 0)]


def test_first_touch_ignores_later_values(messy):
    spec = FunnelSpec(("a", "b", "c"))
    ft = {r.user_id: (r.first_step_name, r.device)
          for r in sg.first_touch_attributes(messy, spec, ["device"]).collect()}
    assert ft["u1"] == ("a", "mobile")
    assert ft["u2"] == ("other", "tablet")
    assert ft["u3"] == ("a", None)


def test_untimed_rows_come_last_and_ties_go_to_smallest_id(spark):
    rows = [(3, "x", "a", None, "late"), (2, "x", "a", "2026-01-01T00:00:05", "tie_hi"),
            (1, "x", "b", "2026-01-01T00:00:05", "tie_lo"), (4, "y", "a", "bogus", "only_untimed")]
    events = spark.createDataFrame(rows, "event_id long, user_id string, step_name string, timestamp string, device string")
    ft = {r.user_id: r.device for r in sg.first_touch_attributes(events, FunnelSpec(("a",)), ["device"]).collect()}
    assert ft == {"x": "tie_lo", "y": "only_untimed"}


def test_results_do_not_depend_on_partitioning(messy):
    spec = FunnelSpec(("a", "b", "c"), attributes=("device",), min_segment_size=1)
    base = sorted(map(tuple, sg.SegmentScan(messy, spec).segment_steps().drop("__attr_index").collect()))
    shuffled = messy.repartition(5, F.rand(7))
    again = sorted(map(tuple, sg.SegmentScan(shuffled, spec).segment_steps().drop("__attr_index").collect()))
    assert base == again


def test_repeating_events_changes_only_raw_counts(messy):
    spec = FunnelSpec(("a", "b", "c"))
    doubled = messy.unionByName(messy)
    assert steps_of(fn.funnel_steps(doubled, spec)) == steps_of(fn.funnel_steps(messy, spec))
    single = {r.step_name: r.event_rows for r in fn.step_event_counts(messy, spec).collect()}
    double = {r.step_name: r.event_rows for r in fn.step_event_counts(doubled, spec).collect()}
    assert double == {k: 2 * v for k, v in single.items()}


def test_drop_off_ties_go_to_the_earliest_step(spark):
    # Steps 1 and 2 both lose half of their users: 4 -> 2 -> 1.
    events = journeys(spark, {"u1": (3, "d"), "u2": (2, "d"), "u3": (1, "d"), "u4": (1, "d")})
    spec = FunnelSpec(THREE)
    steps = fn.funnel_steps(events, spec)
    drops = [r[3] for r in steps_of(steps)]
    assert drops[0] == drops[1] == 0.5
    assert fn.biggest_drop_off(steps, spec).collect()[0].step_name == "step_1"


def test_timestamp_typed_time_column_is_accepted(spark):
    rows = [(1, "x", "a", 5, "late"), (2, "x", "b", 1, "early"), (3, "y", "a", 2, "only")]
    events = spark.createDataFrame(rows, "event_id long, user_id string, step_name string, secs long, device string") \
        .withColumn("timestamp", F.timestamp_seconds("secs")).drop("secs")
    spec = FunnelSpec(("a", "b"))
    ft = {r.user_id: (r.first_step_name, r.device) for r in sg.first_touch_attributes(events, spec, ["device"]).collect()}
    assert ft == {"x": ("b", "early"), "y": ("a", "only")}
    assert [r[0] for r in steps_of(fn.funnel_steps(events, spec))] == [2, 1]


def test_invalid_saved_definitions_are_rejected(spark, sf_dir):
    from funnelcast.sources.tables import definition

    for funnel_id in (5, 6, 7):
        with pytest.raises(ValueError):
            definition(spark, sf_dir, funnel_id)
    spec = definition(spark, sf_dir, 3)
    assert spec.attributes == ("acquisition_source", "plan_tier", "device")
    loose = definition(spark, sf_dir, 12)
    assert (loose.min_conversion_delta, loose.min_step_delta) == (0.04, 0.02)


def test_high_drop_off_threshold_is_strict(spark):
    # Step 1 keeps 3 of 5 users (drop-off exactly 0.4); step 2 keeps 1 of 3 (the biggest).
    users = {"u1": (3, "d"), "u2": (2, "d"), "u3": (2, "d"), "u4": (1, "d"), "u5": (1, "d")}
    spec = FunnelSpec(THREE)
    steps = fn.funnel_steps(journeys(spark, users), spec)
    assert [r[3] for r in steps_of(steps)][0] == 0.4
    rows = [(r.step_name, r.is_biggest) for r in fn.high_drop_off_steps(steps, spec).collect()]
    assert rows == [("step_2", True)]
