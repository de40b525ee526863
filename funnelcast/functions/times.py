"""Event-time expressions.

Client times arrive as text. Only one form is accepted: a date YYYY-MM-DD,
then ``T`` or one space, then HH:MM:SS, an optional fraction of 1 to 6
digits, and an optional ``Z`` or +-HH:MM offset. The offset is applied so the
result is an instant in UTC; text without an offset is taken as UTC.
Impossible dates or times and every other form give null.

Calendar helpers work on the instant's microseconds since the epoch, so they
report UTC dates and hours whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

# Accepted client-time text: date, T or one space, time, optional 1-6 digit
# fraction, optional Z or +-HH:MM offset.
ISO_EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """Strictly parse ISO client-time text into a UTC timestamp (null if invalid).

    The pattern check enforces the accepted form; the cast then rejects
    impossible dates and times. Text without an offset gets ``Z`` so the
    result does not depend on the session time zone.
    """
    s = _col(text)
    has_offset = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    utc_text = F.when(has_offset, s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_EVENT_TIME_PATTERN), utc_text.try_cast(TimestampType()))


def parse_status(text, parsed) -> Column:
    """``ok``, ``missing`` (null or empty text) or ``invalid``."""
    s = _col(text)
    return (
        F.when(s.isNull() | (s == ""), F.lit("missing"))
        .when(_col(parsed).isNull(), F.lit("invalid"))
        .otherwise(F.lit("ok"))
    )


def event_time_of(events, time_col: str) -> Column:
    """The event-time column of ``events``: parsed when text, as is when a timestamp."""
    dtype = events.schema[time_col].dataType
    if isinstance(dtype, StringType):
        return parse_event_time(time_col)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.col(time_col).cast(TimestampType())
    return parse_event_time(F.col(time_col).cast(StringType()))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts) -> Column:
    """Start of the UTC hour holding an instant."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_week_start(ts) -> Column:
    """Monday (UTC) starting the ISO week holding an instant."""
    day = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    # Day 0 (1970-01-01) is a Thursday: Monday is 3 days earlier.
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds with microseconds, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def whole_seconds_between(later, earlier) -> Column:
    """``later - earlier`` in whole seconds, rounded down."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / F.lit(MICROS_PER_SECOND)).cast("bigint")


def iso_utc_text(ts) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` text of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    day = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    secs = F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_SECOND)).cast("int")

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(day).cast("string"), F.lit("T"),
        two(F.floor(secs / 3600)), F.lit(":"), two(F.floor(F.pmod(secs, F.lit(3600)) / 60)), F.lit(":"),
        two(F.pmod(secs, F.lit(60))),
    )
