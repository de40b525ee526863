"""Seeded synthetic shoppers and funnel events with planted conversion effects.

Used for load tests at cluster scale and to check that the divergence scan
recovers known effects. Every draw is a hash of (seed, key, purpose), so a
key gets the same attributes and journey under any partitioning, order or
repetition of the input, and generation needs no shuffle: each input row
expands into its events where it sits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.functions.seeded import bernoulli, uniform_int, weighted_choice
from funnelcast.functions.times import MICROS_PER_SECOND, iso_utc_text

# Attribute distributions of generated shoppers: values and their weights.
DEVICES = (["desktop", "mobile"], [0.45, 0.55])
ACQUISITION_SOURCES = (["organic", "paid_search", "paid_social", "referral"], [0.40, 0.30, 0.20, 0.10])
COUNTRY_CODES = (["US", "GB", "CA", "CX"], [0.60, 0.15, 0.15, 0.10])
SIGNUP_WEEKS = (0, 3)

# The generated checkout funnel and the base probability of entering each step
# after the previous one (everyone enters the first step).
GENERATED_STEPS = ["landing_page_view", "product_page_view", "add_to_cart", "shipping_info_entered",
                   "payment_info_entered", "purchase_complete"]
BASE_RATES = [1.00, 0.75, 0.55, 0.80, 0.85, 0.90]
# Planted effects, by step index: week penalty per signup week at step 1,
# paid_social at step 2, country CX at step 3, mobile at step 4.
WEEK_PENALTY = 0.03
PAID_SOCIAL_PENALTY = 0.28
CX_PENALTY = 0.22
MOBILE_PENALTY = 0.35
RATE_FLOOR = 0.05
# Delay before entering each later step, in seconds (inclusive ranges).
STEP_DELAYS = [None, (5, 120), (5, 120), (5, 120), (30, 300), (30, 300)]
# Journeys start at 2026-03-01T00:00:00 UTC (microseconds since the epoch) plus
# 7 * signup_week + U{0..6} days + U{0..23} hours.
START_MICROS = 1_772_323_200 * MICROS_PER_SECOND

DEFAULT_SEED = 42
DEFAULT_USERS = 50_000


def assign_user_profiles(keys: DataFrame, key_col: str = "user_id", seed: int = DEFAULT_SEED) -> DataFrame:
    """One row per distinct key with independently drawn weighted attributes."""
    distinct = keys.select(F.col(key_col).cast("string").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    return add_profile_attributes(distinct, "user_id", seed)


def add_profile_attributes(df: DataFrame, key_col: str, seed: int) -> DataFrame:
    k = F.col(key_col)
    return df.select(
        k.alias("user_id"),
        weighted_choice(seed, k, "device", *DEVICES).alias("device"),
        weighted_choice(seed, k, "acquisition_source", *ACQUISITION_SOURCES).alias("acquisition_source"),
        weighted_choice(seed, k, "country_code", *COUNTRY_CODES).alias("country_code"),
        uniform_int(seed, k, "signup_week", *SIGNUP_WEEKS).alias("signup_week"),
    )


def _penalized(base: float, penalty: Column) -> Column:
    return F.greatest(F.lit(RATE_FLOOR), F.lit(base) - penalty)


def step_probability(step_index: int) -> Column:
    """Planted probability of entering step ``step_index`` (1..5) given the previous one.

    A penalized rate is floored at 0.05; a rate without a matching rule is
    the base rate unchanged. Attribute matches are exact text.
    """
    base = BASE_RATES[step_index]
    if step_index == 1:
        week = F.col("signup_week")
        return F.when(week.isNotNull(), _penalized(base, F.lit(WEEK_PENALTY) * week)).otherwise(F.lit(base))
    if step_index == 2:
        return F.when(F.col("acquisition_source") == "paid_social",
                      _penalized(base, F.lit(PAID_SOCIAL_PENALTY))).otherwise(F.lit(base))
    if step_index == 3:
        return F.when(F.col("country_code") == "CX", _penalized(base, F.lit(CX_PENALTY))).otherwise(F.lit(base))
    if step_index == 4:
        return F.when(F.col("device") == "mobile", _penalized(base, F.lit(MOBILE_PENALTY))).otherwise(F.lit(base))
    return F.lit(float(base))


def score_step_probabilities(profiles: DataFrame, steps: list[str]) -> DataFrame:
    """Per user and step index 1..5: the planted probability of entering that step."""
    entries = [F.struct(F.lit(i).alias("step_index"), F.lit(steps[i]).alias("step_name"),
                        step_probability(i).cast("double").alias("probability")) for i in range(1, len(steps))]
    return profiles.select("user_id", F.inline(F.array(*entries)))


def journeys(profiles: DataFrame, steps: list[str], seed: int = DEFAULT_SEED) -> DataFrame:
    """Timed funnel events for each profiled user, stopping at the first failed step.

    The entered flag of each step is the running AND of independent draws,
    and its time the running sum of drawn delays; both are plain columns,
    then one row per entered step is emitted with ``inline``.
    """
    k = F.col("user_id")
    week = F.coalesce(F.col("signup_week"), F.lit(0))
    day = uniform_int(seed, k, "start_day", 0, 6)
    hour = uniform_int(seed, k, "start_hour", 0, 23)
    start = F.lit(START_MICROS) + (
        (week * 7 + day).cast("bigint") * F.lit(86_400 * MICROS_PER_SECOND)
        + hour.cast("bigint") * F.lit(3_600 * MICROS_PER_SECOND))
    entered = [F.lit(True)]
    times = [start]
    for i in range(1, len(steps)):
        entered.append(entered[-1] & bernoulli(seed, k, f"enter_{i}", step_probability(i)))
        lo, hi = STEP_DELAYS[i] if i < len(STEP_DELAYS) and STEP_DELAYS[i] else (5, 120)
        times.append(times[-1] + uniform_int(seed, k, f"delay_{i}", lo, hi).cast("bigint") * F.lit(MICROS_PER_SECOND))
    entries = [F.struct(F.lit(s).alias("step_name"), entered[i].alias("__in"),
                        F.timestamp_micros(times[i]).alias("event_time")) for i, s in enumerate(steps)]
    return (
        profiles.select("user_id", "device", "acquisition_source", "country_code", "signup_week",
                        F.inline(F.array(*entries)))
        .where("__in")
        .select("user_id", "step_name", "event_time", "device", "acquisition_source", "country_code", "signup_week")
    )


def generate_event_log(spark: SparkSession, n_users: int = DEFAULT_USERS, seed: int = DEFAULT_SEED,
                       steps: list[str] | None = None) -> DataFrame:
    """Synthetic event log: ``user_0000000`` .. for n_users users, ISO text times.

    ``spark.range`` splits the ids into partitions; each partition generates
    its users' events independently.
    """
    steps = steps or GENERATED_STEPS
    ids = spark.range(n_users).select(F.format_string("user_%07d", F.col("id")).alias("user_id"))
    events = journeys(add_profile_attributes(ids, "user_id", seed), steps, seed)
    return events.select(
        "user_id", "step_name", iso_utc_text("event_time").alias("timestamp"),
        "device", "acquisition_source", "country_code", "signup_week")
