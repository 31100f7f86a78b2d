"""UTC date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """The moment cut to whole seconds, written like `2024-03-10T00:00:00Z`."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = epoch + F.make_dt_interval(secs=F.unix_seconds(timestamp))
    return F.concat(F.translate(utc_ntz.cast("string"), " ", "T"), F.lit("Z"))


def subtract_days(timestamp: Column | str, days: int) -> Column:
    """Subtract `days` 24-hour periods from a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) - days * SECONDS_PER_DAY * 1_000_000
    )


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(1_000_000)
    )
