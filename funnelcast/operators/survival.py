"""How soon users convert, counting journeys that are still open when the log ends.

Users who entered shortly before the end of the log had little time to convert.
Leaving them out, or counting them as lost, both distort the share of converters.
The Kaplan-Meier estimate instead counts each user as long as they are observed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.times import MICROS_PER_SECOND, event_time_of
from funnelcast.operators import funnel as fn
from funnelcast.spec import FunnelSpec


def conversion_time_curve(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Per minute since entry with a conversion: users at risk, converted, and the share converted by then.

    A user enters with their earliest first-step row and converts with their
    earliest last-step row at or after it. All others are observed until the
    latest event of the log. Rows without a valid time, or timed at the epoch
    (a tracker's default), are left out.
    """
    timed = fn.non_null_users(events, spec).select(
        F.col(spec.user_col).alias("user"), F.col(spec.step_col).alias("step"), event_time_of(events, spec.time_col).alias("time"))
    timed = timed.where(F.unix_micros("time") != 0)
    entries = timed.where(F.col("step") == spec.first_step).groupBy("user").agg(F.min("time").alias("entry"))
    # Entries have one row per user, so a user with very many purchases can be split over tasks.
    ends = timed.where(F.col("step") == spec.last_step).select(F.col("user").alias("buyer"), "time")
    users = entries.join(ends, (F.col("user") == F.col("buyer")) & (F.col("time") >= F.col("entry")), "left").groupBy(
        "user", "entry").agg(F.min("time").alias("conversion"))
    log_end = timed.agg(F.max("time").alias("log_end"))
    until = F.unix_micros(F.coalesce("conversion", "log_end")) - F.unix_micros("entry")
    minutes = users.crossJoin(F.broadcast(log_end)).groupBy(F.floor(until / F.lit(60 * MICROS_PER_SECOND)).alias("minute")).agg(
        F.count(F.lit(1)).alias("users"), F.count("conversion").alias("converted"))
    # From here on there is at most one row per minute of the log.
    later = Window.orderBy(F.desc("minute"))
    at_risk = minutes.withColumn("at_risk", F.sum("users").over(later)).where("converted > 0")
    open_share = F.product(1 - F.col("converted") / F.col("at_risk")).over(Window.orderBy("minute"))
    return at_risk.select("minute", "at_risk", "converted", (1 - open_share).alias("converted_share"))
