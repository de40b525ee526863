"""Plan shape of the core jobs, and funnel results against a brute-force version on random logs."""

from hypothesis import given, settings
from hypothesis import strategies as st

from funnelcast import FunnelSpec
from funnelcast.operators import funnel as fn
from funnelcast.operators.segments import SegmentScan
from funnelcast.sources.tables import read_events


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(df):
    return plan_text(df).count("Exchange hashpartitioning")


def test_scan_reads_only_needed_columns(spark, sf_dir):
    events = read_events(spark, sf_dir)
    text = plan_text(fn.funnel_steps(events, FunnelSpec(("visit_landing", "view_product"))))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<user_id:string,step_name:string>" in scan


STEPS = ("a", "b", "c")
logs = st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3", "u4", "u5", None]),
                          st.sampled_from(["a", "b", "c", "x", "A"])), min_size=1, max_size=40)


def brute_force_steps(rows):
    users = {s: {u for u, step in rows if step == s and u is not None} for s in STEPS}
    out = []
    for i, s in enumerate(STEPS):
        reached = len(users[s])
        if i < len(STEPS) - 1:
            cont = len(users[s] & users[STEPS[i + 1]])
            conv = cont / reached if reached else 0.0
        else:
            cont, conv = reached, 1.0
        out.append((i, s, reached, cont, conv, 1.0 - conv))
    return out


@settings(max_examples=15, deadline=None)
@given(logs)
def test_funnel_steps_match_brute_force(spark, rows):
    events = spark.createDataFrame(rows, "user_id string, step_name string")
    shuffled = events.repartition(3) if len(rows) % 2 else events
    got = sorted(tuple(r) for r in fn.funnel_steps(shuffled, FunnelSpec(STEPS)).collect())
    assert got == brute_force_steps(rows)
