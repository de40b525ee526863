"""Days on which conversion moved to a new level, for all users and for each segment.

Daily conversion is noisy, so neighbouring days are joined into periods of equal
conversion. A cut between two periods has to improve the likelihood of the daily
counts by more than a fixed penalty. The best cuts are found exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.times import utc_date
from funnelcast.operators import funnel as fn
from funnelcast.operators.segments import OVERALL_INDEX, SEGMENT_KEYS, segment_memberships, user_facts
from funnelcast.spec import FunnelSpec

CUT_PENALTY = 20.0
#: Totals that differ by less are equal; sums of logarithms are not exact.
EQUAL = 1e-7


def _misfit(users: np.ndarray, converters: np.ndarray) -> np.ndarray:
    """Minus twice the log-likelihood of periods with one conversion rate each."""
    lost = users - converters
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = [np.where(x > 0, x * np.log(x / users), 0.0) for x in (converters, lost)]
    return -2 * (terms[0] + terms[1])


def level_periods(entrants: np.ndarray, converters: np.ndarray, penalty: float = CUT_PENALTY) -> list[int]:
    """First positions of the periods into which a series is cut at the least total.

    Among equal totals, the fewest cuts win, then the earliest. Works from the
    end: the best way to cut the rest after a period is known when the period is
    chosen, so the time grows with the square of the number of days.
    """
    n = len(entrants)
    users, bought = (np.concatenate([[0], np.cumsum(x, dtype=np.int64)]) for x in (entrants, converters))
    total, cuts, after = np.zeros(n + 1), np.full(n + 1, -1), np.full(n + 1, n)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        totals = _misfit(users[ends] - users[start], bought[ends] - bought[start]) + total[ends] + penalty * (ends < n)
        best = np.flatnonzero(totals <= totals.min() + EQUAL)
        # argmin takes the first of the fewest, which is the earliest end.
        chosen = best[np.argmin(cuts[ends[best]])]
        total[start], cuts[start], after[start] = totals[chosen], cuts[ends[chosen]] + 1, ends[chosen]
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(after[at])
    return starts


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date")
    starts = level_periods(days["entrants"].to_numpy(), days["converters"].to_numpy())
    lasts = [*(s - 1 for s in starts[1:]), len(days) - 1]
    sums = [np.add.reduceat(days[c].to_numpy(), starts) for c in ("entrants", "converters")]
    conversion = sums[1] / sums[0]
    return pd.DataFrame({
        "segment_column": days["segment_column"].iloc[0], "segment_value": days["segment_value"].iloc[0],
        "start_date": days["date"].to_numpy()[starts], "end_date": days["date"].to_numpy()[lasts],
        "entrants": sums[0], "converters": sums[1], "conversion": conversion,
        "change": [None, *np.diff(conversion)]})


def conversion_level_shifts(events: DataFrame, spec: FunnelSpec, attributes: Sequence[str]) -> DataFrame:
    """The periods of level conversion of all users (null segment) and of each large enough segment.

    Users count on the UTC date of their earliest first-step row with a valid
    time; the epoch, a tracker's default, is none. A steady series has one period.
    """
    time = F.col("__event_time")
    entry = F.min(F.when((F.col(spec.step_col) == F.lit(spec.first_step)) & (F.unix_micros(time) != 0), time))
    facts = user_facts(events, spec, attributes, extra={"__entry_time": entry}).where(F.col(fn.flag(0)).cast("boolean"))
    days = segment_memberships(facts, spec, attributes, extra_cols=["__entry_time"]).groupBy(
        *SEGMENT_KEYS, utc_date("__entry_time").alias("date")).agg(
            F.count(F.lit(1)).alias("entrants"), F.count_if(F.col(fn.flag(spec.n_steps - 1)).cast("boolean")).alias("converters"))
    # A segment's size includes users without an entry date.
    size = F.sum("entrants").over(Window.partitionBy(*SEGMENT_KEYS))
    large = (F.col("size") >= max(spec.min_segment_size, 1)) | (F.col("__attr_index") == OVERALL_INDEX)
    # A group is one row per day.
    return days.withColumn("size", size).where(large & F.col("date").isNotNull()).groupBy(*SEGMENT_KEYS).applyInPandas(
        _periods, "segment_column string, segment_value string, start_date date, end_date date, entrants long, converters long, "
                  "conversion double, change double")
