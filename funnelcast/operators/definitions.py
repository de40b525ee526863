"""Saved funnel definitions: validation, and every valid definition's step table in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.rates import ratio_or_zero


def _first_steps(definitions: DataFrame) -> list[str]:
    """First step names of all definitions (a small configuration table)."""
    rows = definitions.select(F.try_element_at("step_order", F.lit(1)).alias("s")).where(F.col("s").isNotNull()).collect()
    return sorted({r["s"] for r in rows})


def validate_funnel_definitions(definitions: DataFrame, events: DataFrame, user_col: str = "user_id",
                                step_col: str = "step_name") -> DataFrame:
    """One row per definition: valid, the first failing reason, and the attributes that exist.

    Reasons in order: empty_steps, repeated_step, no_first_step_users. The
    data check looks only for event rows whose step is some definition's
    first step, so it is one filtered scan with a tiny result.
    """
    firsts = _first_steps(definitions)
    present = (
        events.where(F.col(user_col).isNotNull() & F.col(step_col).isin(firsts))
        .groupBy(F.col(step_col).alias("__first")).agg(F.lit(True).alias("__has_users"))
    )
    steps = F.col("step_order")
    reason = (
        F.when(steps.isNull() | (F.size(steps) == 0), F.lit("empty_steps"))
        .when(F.size(F.array_distinct(steps)) < F.size(steps), F.lit("repeated_step"))
        .when(F.col("__has_users").isNull(), F.lit("no_first_step_users"))
    )
    event_columns = F.array(*[F.lit(c) for c in events.columns])
    analysed = F.coalesce(
        F.filter(F.array_distinct("attribute_columns"), lambda a: F.array_contains(event_columns, a)),
        F.array().cast("array<string>"))
    joined = definitions.join(F.broadcast(present), F.try_element_at(steps, F.lit(1)) == F.col("__first"), "left")
    return joined.select("funnel_id", reason.alias("reason"), analysed.alias("attributes_analyzed")).select(
        "funnel_id", F.col("reason").isNull().alias("valid"), "reason", "attributes_analyzed")


def batch_step_tables(definitions: DataFrame, events: DataFrame, user_col: str = "user_id",
                      step_col: str = "step_name") -> DataFrame:
    """Step tables of every valid definition, computed together over one shuffle of the events.

    Each distinct step name of the valid definitions gets one per-user flag;
    one global aggregation then counts reached and continued users for every
    definition's steps. Definitions whose first step nobody reached are
    dropped (they are invalid).
    """
    rows = definitions.select("funnel_id", "step_order").collect()
    defs = []
    for r in rows:
        steps = list(r["step_order"] or [])
        if steps and len(set(steps)) == len(steps):
            defs.append((int(r["funnel_id"]), steps))
    spark = events.sparkSession
    schema = ("funnel_id bigint, step_index int, step_name string, users_reached bigint, users_continued bigint, "
              "step_conversion double, drop_off double")
    if not defs:
        return spark.createDataFrame([], schema)
    names = sorted({s for _, steps in defs for s in steps})
    index = {s: i for i, s in enumerate(names)}
    step = F.col(step_col)
    flags = (
        events.where(F.col(user_col).isNotNull() & step.isin(names))
        .groupBy(user_col)
        .agg(*[F.bool_or(step == F.lit(s)).alias(f"__s{index[s]}") for s in names])
    )
    aggs, entries = [], []
    for fid, steps in defs:
        n = len(steps)
        for i, s in enumerate(steps):
            a = F.col(f"__s{index[s]}")
            aggs.append(F.count_if(a).alias(f"__r{fid}_{i}"))
            if i < n - 1:
                aggs.append(F.count_if(a & F.col(f"__s{index[steps[i + 1]]}")).alias(f"__c{fid}_{i}"))
        for i, s in enumerate(steps):
            reached = F.col(f"__r{fid}_{i}")
            cont = F.col(f"__c{fid}_{i}") if i < n - 1 else reached
            conv = ratio_or_zero(cont, reached) if i < n - 1 else F.lit(1.0)
            entries.append(F.struct(
                F.lit(fid).cast("bigint").alias("funnel_id"), F.lit(i).alias("step_index"), F.lit(s).alias("step_name"),
                reached.alias("users_reached"), cont.alias("users_continued"), conv.alias("step_conversion"),
                F.col(f"__r{fid}_0").alias("__entrants")))
    totals = flags.agg(*aggs)
    return (
        totals.select(F.inline(F.array(*entries)))
        .where(F.col("__entrants") > 0)
        .withColumn("drop_off", F.lit(1.0) - F.col("step_conversion"))
        .drop("__entrants")
    )
