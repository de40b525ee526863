"""Visits and moves against plain Python on made-up logs, with one id that holds most events."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import median_low

import pytest

from funnelcast.operators import change, sessions
from funnelcast.spec import FunnelSpec

STEPS = ("enter", "look", "buy")
SPEC = FunnelSpec(STEPS, ("device",))
START = datetime(2026, 1, 5)


@pytest.fixture(scope="module")
def log():
    """Rows (event_id, user_id, step_name, timestamp, device), with equal times, exact gaps, repeats and bad times."""
    rng = random.Random(4)
    rows = []
    for user in ["shared"] * 30 + [f"u{i}" for i in range(25)]:
        at = START + timedelta(seconds=rng.randint(0, 14 * 86_400))
        for _ in range(rng.randint(1, 25)):
            rows.append((len(rows), user, rng.choice([*STEPS, "search", "Buy"]), at.isoformat(), rng.choice(["a", "b", None])))
            at += timedelta(microseconds=rng.choice([0, 1, 299_999_999, 300_000_000, 1_800_000_000, 1_800_000_001, 9_000_000_000]))
    rows += [(len(rows), None, "buy", START.isoformat(), "a"), (len(rows) + 1, "u1", "buy", "yesterday", "a")]
    return rows + rng.choices(rows, k=40)


def visits(log, gap=1800):
    """Each user's visits as lists of (time, id, step)."""
    users = defaultdict(set)
    for event_id, user, step, text, _ in log:
        if user is not None and text != "yesterday":
            users[user].add((datetime.fromisoformat(text), event_id, step))
    found = []
    for user, events in users.items():
        for event in sorted(events):
            if found and found[-1][0] == user and event[0] - found[-1][1][-1][0] <= timedelta(seconds=gap):
                found[-1][1].append(event)
            else:
                found.append((user, [event]))
    return found


@pytest.fixture(scope="module")
def events(spark, log):
    schema = "event_id long, user_id string, step_name string, timestamp string, device string"
    return spark.createDataFrame(log, schema).repartition(6)


@pytest.mark.parametrize("gap", [1800, 60])
def test_visits_match_plain_python(events, log, gap):
    expected = []
    for user, own in visits(log, gap):
        depths = [STEPS.index(step) for _, _, step in own if step in STEPS]
        expected.append((user, own[0][0], own[-1][0], (own[-1][0] - own[0][0]).total_seconds(), len(own), own[0][2], own[-1][2],
                         STEPS[max(depths)] if depths else None))
    found = sessions.journey_sessions(events, SPEC, gap).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_moves_match_plain_python(events, log):
    moves = defaultdict(list)
    for user, own in visits(log):
        for event, after in zip(own, [*own[1:], None]):
            moves[event[2], after and after[2]].append((user, after and (after[0] - event[0]).total_seconds()))
    totals = defaultdict(int)
    for (step, _), each in moves.items():
        totals[step] += len(each)
    expected = {pair: (len(each), len({u for u, _ in each}), len(each) / totals[pair[0]],
                       median_low([s for _, s in each]) if pair[1] else None) for pair, each in moves.items()}
    found = {(r.step_name, r.next_step_name): tuple(r)[2:] for r in sessions.session_next_steps(events, SPEC).collect()}
    assert found == expected


def test_visits_need_no_task_with_all_events_of_a_user(events):
    """Events are shuffled once, by user and time slot; what is ordered per user is already one row per slot."""
    plan = sessions.journey_sessions(events, SPEC)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user") == 2
    assert "Exchange hashpartitioning(user#" in plan and ", slot#" in plan


def test_effects_sum_to_the_change_and_absent_values_count(spark):
    # Made-up cohorts: in the second week device b converts better and c is new; in the fourth there is no week before.
    weeks = {0: {"a": (6, 3), "b": (4, 1)}, 1: {"a": (3, 1), "b": (5, 4), "c": (2, 2), None: (1, 0)}, 3: {"a": (2, 1)}}
    rows = []
    for week, devices in weeks.items():
        for device, (users, buyers) in devices.items():
            for i in range(users):
                at = (START + timedelta(days=7 * week, seconds=i)).isoformat()
                for step in STEPS[:1] + STEPS[2:] * (i < buyers):
                    rows.append((len(rows), f"{week}{device}{i}", step, at, device))
    frame = spark.createDataFrame(rows, "event_id long, user_id string, step_name string, timestamp string, device string")
    found = {r.value: r for r in change.conversion_change_drivers(frame, SPEC, ["device"]).collect()}
    assert set(found) == {"a", "b", "c", None} and {str(r.week_start) for r in found.values()} == {"2026-01-12"}
    total = 7 / 11 - 4 / 10
    assert abs(sum(r.mix_effect + r.rate_effect for r in found.values()) - total) < 1e-12
    assert all(abs(r.cohort_change - total) < 1e-12 for r in found.values())
    c, b = found["c"], found["b"]
    assert (c.prev_share, c.prev_conversion, c.rate_effect) == (0.0, None, 0.0)
    assert abs(c.mix_effect - 2 / 11 * (1 - (7 / 11 + 0.4) / 2)) < 1e-12
    assert abs(b.rate_effect - (4 / 5 - 1 / 4) * (5 / 11 + 4 / 10) / 2) < 1e-12
