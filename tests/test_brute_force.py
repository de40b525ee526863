"""Jobs without reference SQL, checked against plain-Python versions or their stated error bounds."""

import json
import os

from funnelcast.plans import analysis, reports


def parse_csv_line(line):
    """Plain-Python reading of one export line: fields, or None when the quoting is broken."""
    fields, cur, i, quoted_field = [], [], 0, False
    at_start = True
    while i < len(line):
        ch = line[i]
        if at_start and ch == '"':
            quoted_field, at_start = True, False
            i += 1
            while True:
                if i >= len(line):
                    return None
                if line[i] == '"':
                    if i + 1 < len(line) and line[i + 1] == '"':
                        cur.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                cur.append(line[i])
                i += 1
            if i < len(line) and line[i] != ",":
                return None
            continue
        if ch == ",":
            fields.append(("".join(cur), quoted_field))
            cur, quoted_field, at_start = [], False, True
            i += 1
            continue
        if ch == '"':
            return None
        cur.append(ch)
        at_start = False
        i += 1
    fields.append(("".join(cur), quoted_field))
    return fields


def expected_csv_rows(lines):
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    good, bad = {}, {}
    for name, rows in by_file.items():
        header_line = rows[1].lstrip("\ufeff")
        header = header_line.split(",")
        for no, line in rows.items():
            if no == 1:
                continue
            fields = parse_csv_line(line) if line != "" else None
            if line == "":
                bad[(name, no)] = "empty_line"
            elif fields is None:
                bad[(name, no)] = "unclosed_quote"
            elif line.lstrip("\ufeff") == header_line:
                bad[(name, no)] = "repeated_header"
            elif len(fields) != len(header):
                bad[(name, no)] = "field_count"
            else:
                values = {h: (v if v != "" else None) for h, (v, _) in zip(header, fields)}
                good[(name, no)] = values
    return good, bad


def test_drill_down_matches_plain_python(spark, sf_dir):
    from funnelcast.operators import funnel as fn
    from funnelcast.operators.segments import user_facts
    from funnelcast.sources.tables import definition, read_events

    spec = definition(spark, sf_dir, 1)
    attrs = list(spec.attributes)
    facts = user_facts(read_events(spark, sf_dir), spec, attrs).select(
        fn.flag(0), fn.flag(spec.n_steps - 1), *attrs).collect()
    users = [(r[0], r[1], {a: (None if r[a] is None else str(r[a])) for a in attrs}) for r in facts]

    def rate(group):
        n = sum(1 for f, _, _ in group if f)
        return n, (sum(1 for _, l, _ in group if l) / n if n else 0.0)

    _, overall = rate(users)
    expected, frontier = {}, [((), users, overall)]
    level = 1
    while frontier and level <= len(attrs):
        nxt = []
        for path, group, parent in frontier:
            used = {p.split("=", 1)[0] for p in path}
            for a in attrs:
                if a in used:
                    continue
                values = {u[2][a] for u in group if u[2][a] is not None}
                for v in values:
                    sub = [u for u in group if u[2][a] == v]
                    n, r = rate(sub)
                    if n >= spec.min_segment_size and abs(r - parent) >= spec.min_conversion_delta:
                        p = path + (f"{a}={v}",)
                        expected[p] = (level, n, round(r, 12), round(r - parent, 12))
                        nxt.append((p, sub, r))
        frontier, level = nxt, level + 1
    got = {tuple(r.path): (r.level, r.segment_n, round(r.segment_end_to_end, 12), round(r.delta, 12))
           for r in reports.drill_down_segments(spark, sf_dir).collect()}
    assert got == expected


def test_approximate_jobs_stay_within_bounds(spark, sf_dir):
    exact = {r.step_index: r.users_reached for r in analysis.step_reach(spark, sf_dir).collect()}
    for r in reports.approx_step_reach(spark, sf_dir).collect():
        assert abs(r.approx_users - exact[r.step_index]) <= 0.03 * exact[r.step_index] + 2
    # Segment sizes without the gate: every segment with a first-step user.
    from funnelcast.operators.segments import SegmentScan
    from funnelcast.sources.tables import definition, read_events

    events = read_events(spark, sf_dir)
    scan = SegmentScan(events, definition(spark, sf_dir, 1), min_size=1)
    sizes = {(r.segment_column, r.segment_value): r.segment_n for r in scan.segment_sizes().collect()}
    approx = {(r.segment_column, r.segment_value): r.approx_n for r in reports.approx_segment_sizes(spark, sf_dir).collect()}
    assert set(approx) == set(sizes)
    for key, n in sizes.items():
        assert abs(approx[key] - n) <= 0.03 * n + 2


def test_latency_quantiles_are_near_their_ranks(spark, sf_dir):
    from funnelcast.operators import timing
    from funnelcast.sources.tables import definition, read_events

    gaps = {}
    for r in timing.first_step_gaps(read_events(spark, sf_dir), definition(spark, sf_dir, 1)).collect():
        gaps.setdefault(r.step_index, []).append(r.gap)
    for r in reports.step_latency_quantiles_approx(spark, sf_dir).collect():
        values = sorted(gaps.get(r.step_index, []))
        if not values:
            assert r.p50_seconds is None
            continue
        n = len(values)
        for q, got in [(0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)]:
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_findings_json_round_trip(spark, sf_dir):
    doc = json.loads(analysis.sink_findings_json(spark, sf_dir).collect()[0].document)
    row = analysis.analyze_findings(spark, sf_dir).collect()[0].asDict(recursive=True)
    assert set(doc) == {"overall", "divergent_segments", "attribute_columns_analyzed", "small_segment_counts"}
    assert doc["overall"]["total_users"] == row["overall"]["total_users"]
    assert doc["overall"]["steps"] == row["overall"]["steps"]
    assert doc["overall"]["biggest_drop_off_step"] == row["overall"]["biggest_drop_off_step"]
    assert doc["divergent_segments"] == row["divergent_segments"]
    assert doc["small_segment_counts"] == row["small_segment_counts"]


def test_one_step_funnel_keeps_null_biggest_drop_off(spark, sf_dir):
    doc = json.loads(analysis.sink_findings_json(spark, sf_dir, funnel_id=4).collect()[0].document)
    assert "biggest_drop_off_step" in doc["overall"] and doc["overall"]["biggest_drop_off_step"] is None
    assert doc["divergent_segments"] == [] or isinstance(doc["divergent_segments"], list)


def test_data_folder_is_not_named_in_library():
    root = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "funnelcast")
    for folder, _, files in os.walk(root):
        for f in files:
            if f.endswith(".py"):
                assert "testdata" not in open(os.path.join(folder, f)).read(), f


def test_ordered_funnel_is_the_same_for_every_bucket_length(spark, sf_dir):
    from funnelcast.operators import timing
    from funnelcast.sources.tables import definition, read_events

    events, spec = read_events(spark, sf_dir), definition(spark, sf_dir, 1)
    results = [sorted(map(tuple, timing.ordered_funnel_window(events, spec, bucket_seconds=s).collect()))
               for s in (300, 7, 10 ** 8)]
    assert results[0] == results[1] == results[2]


def test_ordered_funnel_matches_chains_followed_one_by_one(spark):
    """Random made-up journeys with equal times and chains that cross buckets."""
    import random
    from datetime import datetime, timedelta

    from funnelcast.operators import timing
    from funnelcast.spec import FunnelSpec

    rng, steps, window = random.Random(4), ("a", "b", "c", "d"), 40
    journeys = {f"u{u}": [(rng.choice(steps), rng.randint(0, 90)) for _ in range(rng.randint(1, 14))] for u in range(400)}
    reached = [0] * len(steps)
    for rows in journeys.values():
        best = -1
        for start in (t for step, t in rows if step == "a"):
            at, k = start, 0
            while k + 1 < len(steps):
                later = [t for step, t in rows if step == steps[k + 1] and at <= t <= start + window]
                if not later:
                    break
                at, k = min(later), k + 1
            best = max(best, k)
        for k in range(best + 1):
            reached[k] += 1
    begin = datetime(2026, 2, 3)
    events = spark.createDataFrame(
        [(user, step, (begin + timedelta(seconds=t)).isoformat()) for user, rows in journeys.items() for step, t in rows],
        "user_id string, step_name string, timestamp string")
    found = timing.ordered_funnel_window(events, FunnelSpec(steps), window_seconds=window, bucket_seconds=10)
    assert [r.users_in_order for r in found.orderBy("step_index").collect()] == reached
    assert 0 < reached[3] < reached[2] < reached[1] < reached[0]


def test_ordered_funnel_scans_events_once(spark, sf_dir):
    plan = reports.ordered_funnel_window(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
