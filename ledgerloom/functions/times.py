"""Date and time arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(value: dt.date) -> Column:
    """Convert a date or naive datetime to a timestamp_ntz literal. `F.lit` would apply the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def utc_now() -> dt.datetime:
    """Return the current UTC time as a naive datetime."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(timestamp: str) -> Column:
    """Return seconds since the Unix epoch, with microsecond precision."""
    return seconds_between(timestamp_ntz_literal(dt.date(1970, 1, 1)), F.col(timestamp))


def hour_start(timestamp: str) -> Column:
    """Truncate `timestamp` to the hour."""
    return F.expr(
        f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp}))"
    )


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Truncate `timestamp` to the start date of its "day", "week" (starting Monday) or "month"."""
    date = F.to_date(timestamp)
    return date if grain == "day" else F.trunc(date, grain)
