"""Time arithmetic on epoch microseconds.

Spark's built-in interval and truncation functions use the session time zone, where DST means "28 days later" is
not always 672 hours. These functions use elapsed time and take an explicit time zone wherever one matters.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
HOURS_PER_WEEK = WEEK // HOUR
FIRST_MONDAY_OFFSET = 4 * DAY

# Time zone that defines the day boundaries for KPIs.
PLATFORM_ZONE = "Europe/Madrid"

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def shift(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` of elapsed time to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Compute exact integer floor division, including for negative values."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor_col), divisor_col)


def time_bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the timestamp's ``width``-sized bucket since the epoch, e.g. its UTC hour or day."""
    return floor_div(F.unix_micros(timestamp), to_micros(width))


def hour_of_week(timestamp: Column | str) -> Column:
    """Return the UTC hour of the week, from 0 (Monday 00:00) to 167."""
    micros_since_monday = F.pmod(
        F.unix_micros(timestamp) - to_micros(FIRST_MONDAY_OFFSET),
        F.lit(to_micros(WEEK)),
    )
    return F.call_function("div", micros_since_monday, F.lit(to_micros(HOUR))).cast(
        "int"
    )


def weekday_and_hour(week_hour: Column) -> list[Column]:
    """Split an hour of the week into ``weekday`` (1 for Monday) and ``hour`` columns."""
    return [
        (floor_div(week_hour, 24) + 1).cast("int").alias("weekday"),
        (week_hour % 24).alias("hour"),
    ]


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def local_date(timestamp: Column | str, zone: str = PLATFORM_ZONE) -> Column:
    """Return the timestamp's date in ``zone``."""
    return utc_date(F.from_utc_timestamp(timestamp, zone))


def local_midnight(day: Column | str, zone: str = PLATFORM_ZONE) -> Column:
    """Return the start-of-day timestamp for ``day`` in ``zone``."""
    zero = F.lit(0)
    return F.make_timestamp_ltz(
        F.year(day), F.month(day), F.dayofmonth(day), zero, zero, zero, F.lit(zone)
    )


def local_midnight_ms(day: Column | str, zone: str = PLATFORM_ZONE) -> Column:
    """Return :func:`local_midnight` in epoch milliseconds, used as the timestamp of a daily KPI value."""
    return F.unix_millis(local_midnight(day, zone))


def format_date_key(day: Column) -> Column:
    """Format a date as a ``yyyy-MM-dd`` string."""
    return day.cast("string")


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Interpret a ``TIMESTAMP_NTZ`` as UTC, which avoids DST gaps and overlaps."""
    return F.timestamp_seconds(
        (timestamp_ntz - F.expr(_NTZ_EPOCH)).cast("decimal(18,6)")
    )


def utc_to_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC; the inverse of :func:`ntz_to_utc`."""
    return F.expr(_NTZ_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(
        timestamp
    )
