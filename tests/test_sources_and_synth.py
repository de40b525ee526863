"""CSV export parsing, event sinks, time parsing and the seeded generator."""

import pytest
from pyspark.sql import functions as F

from funnelcast.functions.times import parse_event_time
from funnelcast.operators import synth
from funnelcast.session import fresh_path


def test_time_parsing_is_strict(spark):
    cases = {
        "2026-02-03T10:15:00": "2026-02-03 10:15:00",
        "2026-02-03 10:15:00.5": "2026-02-03 10:15:00.5",
        "2026-02-03T10:15:00+02:00": "2026-02-03 08:15:00",
        "2026-02-03T10:15:00Z": "2026-02-03 10:15:00",
        "2026-02-30T10:00:00": None, "2026-02-03T25:61:00": None, "26/02/2026 09:15": None,
        "": None, "not_a_time": None, "2026-02-03T10:15:00.1234567": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: (r.t.strftime("%Y-%m-%d %H:%M:%S.%f").rstrip("0").rstrip(".") if r.t else None)
           for r in df.select("s", parse_event_time("s").alias("t")).collect()}
    assert got == cases


# Made-up export files: a BOM header, quoted commas, doubled quotes, an
# unclosed quote, a short line, an empty line and a repeated header.
LINES = [
    ("f1.csv", 1, "\ufeffuser_id,step_name,timestamp,device"),
    ("f1.csv", 2, '007,a,2026-01-01T00:00:00,"tab, let"'),
    ("f1.csv", 3, 'u2,b,2026-01-01 00:00:01,"promo ""spring"""'),
    ("f1.csv", 4, 'u3,c,2026-01-01T00:00:02,"unclosed'),
    ("f1.csv", 5, "u4,c"),
    ("f1.csv", 6, ""),
    ("f1.csv", 7, "user_id,step_name,timestamp,device"),
    ("f2.csv", 1, "timestamp,user_id,step_name,country_code,plan_tier"),
    ("f2.csv", 2, "bad-time,u5,a,NA,"),
]


def test_generator_is_deterministic_under_repartitioning(spark):
    a = synth.generate_event_log(spark, 2000, seed=7)
    b = synth.generate_event_log(spark, 2000, seed=7).repartition(3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = synth.generate_event_log(spark, 2000, seed=8)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_generated_attribute_shares(spark):
    n = 20000
    profiles = synth.add_profile_attributes(
        spark.range(n).select(F.col("id").cast("string").alias("k")), "k", 42)
    share = {r.device: r["count"] / n for r in profiles.groupBy("device").count().collect()}
    bound = 4 * (0.45 * 0.55 / n) ** 0.5
    assert share["desktop"] == pytest.approx(0.45, abs=bound)


def test_assigned_profiles_follow_the_weights(spark, sf_dir):
    from funnelcast.plans import synthetic

    profiles = synthetic.assign_user_profiles(spark, sf_dir)
    n = profiles.count()
    assert n == profiles.select("user_id").distinct().count()
    weights = {"device": dict(zip(*synth.DEVICES)), "acquisition_source": dict(zip(*synth.ACQUISITION_SOURCES)),
               "country_code": dict(zip(*synth.COUNTRY_CODES)), "signup_week": {w: 0.25 for w in range(4)}}
    for attr, w in weights.items():
        shares = {r[attr]: r["count"] / n for r in profiles.groupBy(attr).count().collect()}
        for value, p in w.items():
            assert abs(shares.get(value, 0.0) - p) <= 4 * (p * (1 - p) / n) ** 0.5, (attr, value)
    # Independence: the joint share of two attributes is the product of the margins.
    joint = profiles.where((F.col("device") == "mobile") & (F.col("country_code") == "US")).count() / n
    p = 0.55 * 0.60
    assert abs(joint - p) <= 4 * (p * (1 - p) / n) ** 0.5
    other = synth.assign_user_profiles(spark.read.parquet(f"{sf_dir}/user_profiles.parquet"), "user_id", seed=7)
    assert other.join(profiles, ["user_id", "device", "acquisition_source", "country_code", "signup_week"]).count() < n


def test_generated_journeys_follow_their_probabilities(spark, sf_dir):
    from funnelcast.plans import synthetic

    events = synthetic.generate_funnel_events(spark, sf_dir)
    probs = synthetic.score_step_probabilities(spark, sf_dir)
    users = events.where(F.col("step_name") == "visit_landing").count()
    expected = {0: float(users)}
    cumulative = probs.groupBy("user_id").pivot("step_index", [1, 2, 3, 4, 5]).agg(F.first("probability"))
    prod = F.lit(1.0)
    sums = []
    for k in range(1, 6):
        prod = prod * F.col(str(k))
        sums.append(F.sum(prod).alias(str(k)))
    row = cumulative.agg(*sums).collect()[0]
    for k in range(1, 6):
        expected[k] = row[str(k)]
    from funnelcast.sources.tables import definition

    steps = definition(spark, sf_dir, 1).steps
    counts = {r.step_name: r["count"] for r in events.groupBy("step_name").count().collect()}
    for k, s in enumerate(steps):
        mean = expected[k]
        assert abs(counts.get(s, 0) - mean) <= 4 * max(mean, 1.0) ** 0.5 + 1, s
    delays = events.groupBy("user_id").agg(
        (F.max(F.unix_seconds("event_time")) - F.min(F.unix_seconds("event_time"))).alias("span"),
        F.count(F.lit(1)).alias("n"))
    bad = delays.where(F.col("span") > (F.col("n") - 1) * 300).count()
    assert bad == 0


def test_default_generated_log_meets_its_stated_rates(spark):
    log = synth.generate_event_log(spark)
    counts = {r.step_name: r["count"] for r in log.groupBy("step_name").count().collect()}
    n = counts[synth.GENERATED_STEPS[0]]
    assert n == synth.DEFAULT_USERS
    assert abs(counts[synth.GENERATED_STEPS[-1]] / n - 0.1603) <= 0.007
    # Population rate of each step given the previous one, from the planted rules and the attribute mix.
    population = [0.705, 0.494, 0.778, 0.6575, 0.9]
    for i, p in enumerate(population, start=1):
        prev, cur = counts[synth.GENERATED_STEPS[i - 1]], counts[synth.GENERATED_STEPS[i]]
        assert abs(cur / prev - p) <= 4 * (p * (1 - p) / prev) ** 0.5, synth.GENERATED_STEPS[i]
