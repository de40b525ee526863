"""Periods of level conversion against all ways to cut a series, and on made-up logs."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from funnelcast.operators import adjusted, shifts, survival
from funnelcast.spec import FunnelSpec

SPEC = FunnelSpec(("enter", "buy"), ("device",), min_segment_size=30)
SCHEMA = "event_id long, user_id string, step_name string, timestamp string, device string"


def total(users, buyers, starts, penalty):
    found = penalty * (len(starts) - 1)
    for low, high in zip(starts, [*starts[1:], len(users)]):
        n, x = sum(users[low:high]), sum(buyers[low:high])
        found -= 2 * sum(k * math.log(k / n) for k in (x, n - x) if k)
    return found


@pytest.mark.parametrize("seed", range(20))
def test_cuts_are_the_best_of_all(seed):
    rng = random.Random(seed)
    users = [rng.randint(1, 60) for _ in range(9)]
    buyers = [min(n, round(n * rng.choice([0, 0.2, 0.8, 1]))) for n in users]
    ways = [[0, *cuts] for k in range(9) for cuts in combinations(range(1, 9), k)]
    # Ways come with the fewest cuts first, then the earliest, so the first of equal totals is wanted.
    best = min(ways, key=lambda starts: round(total(users, buyers, starts, 5), 6))
    assert shifts.level_periods(np.array(users), np.array(buyers), 5) == best


def test_equal_totals_take_the_earliest_cut():
    # The middle day fits both sides equally well.
    assert shifts.level_periods(np.array([100, 2, 100]), np.array([0, 1, 100])) == [0, 1]
    assert shifts.level_periods(np.array([50] * 6), np.array([10] * 6)) == [0]


def test_a_shift_is_found_for_all_and_for_its_segment_only(spark):
    # A made-up log: from the sixth day on, users of device a buy more often; device c is too small to report.
    rows = []
    for day in range(10):
        for device, users, buyers in (("a", 100, 80 if day >= 5 else 10), ("b", 100, 30), ("c", 1, 1), (None, 5, 1)):
            for i in range(users):
                at = (datetime(2026, 1, 5, 8) + timedelta(days=day, seconds=i)).isoformat()
                rows += [(len(rows) + k, f"{device}{day}-{i}", step, at, device) for k, step in enumerate(SPEC.steps[:1 + (i < buyers)])]
    rows += rows[:50] + [(10**6, "b0-0", "enter", "1970-01-01T00:00:00", "b"), (10**6 + 1, "x", "enter", "soon", "b")]
    found = shifts.conversion_level_shifts(spark.createDataFrame(rows, SCHEMA), SPEC, ["device"]).collect()
    periods = {(r.segment_value, r.start_date.day): r for r in found}
    assert set(periods) == {(None, 5), (None, 10), ("a", 5), ("a", 10), ("b", 5)}
    second = periods["a", 10]
    assert (second.end_date, second.entrants, second.converters, second.conversion) == (date(2026, 1, 14), 500, 400, 0.8)
    assert abs(second.change - 0.7) < 1e-12 and periods["a", 5].change is None
    assert periods["b", 5].entrants == 1000 and periods["b", 5].conversion == 0.3


def test_curve_counts_open_journeys_while_they_are_observed(spark):
    # A made-up log over ten minutes; d buys before entering only, e enters late.
    minutes = {"a": (0, 1), "b": (0, 4), "c": (0, None), "d": (3, 2), "e": (8, None), "f": (5, 9)}
    rows = []
    for user, times in minutes.items():
        rows += [(len(rows) + k, user, step, f"2026-01-05T08:{m:02}:30", "a")
                 for k, (step, m) in enumerate(zip(SPEC.steps, times)) if m is not None]
    rows += [(90, "z", "other", "2026-01-05T08:10:30", "a"), (91, "c", "enter", "1970-01-01T00:00:00", "a"), (92, None, "buy", "2026-01-06T08:00:00", "a")]
    found = [tuple(r) for r in survival.conversion_time_curve(spark.createDataFrame(rows + rows[:3], SCHEMA), SPEC).orderBy("minute").collect()]
    assert [r[:3] for r in found] == [(1, 6, 1), (4, 4, 2)]
    assert [round(r[3], 12) for r in found] == [round(1 - 5 / 6, 12), round(1 - 5 / 6 * 2 / 4, 12)]


def test_a_segment_that_only_differs_by_mix_has_no_delta_of_its_own(spark):
    # Made-up users: conversion depends on the source alone, and device a has more of the bad source.
    rows = []
    for device, source, users in (("a", "bad", 80), ("a", "good", 20), ("b", "bad", 20), ("b", "good", 80), (None, "good", 10)):
        for i in range(users):
            for step in SPEC.steps[:1 + (i % 10 < (1 if source == "bad" else 6))]:
                rows.append((len(rows), f"{device}{source}{i}", step, "2026-01-05T08:00:00", device, source))
    frame = spark.createDataFrame(rows, SCHEMA + ", source string")
    found = {r.segment_value: r for r in adjusted.mix_adjusted_segment_deltas(frame, SPEC, ["device", "source"]).collect()}
    assert set(found) == {"a", "b", "good", "bad"}
    assert abs(found["a"].conversion - 0.2) < 1e-12 and abs(found["a"].adjusted_delta) < 1e-12
    assert abs(found["b"].adjusted_delta) < 1e-12 and found["good"].adjusted_delta > 0.1
