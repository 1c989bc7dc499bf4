"""UTC time arithmetic that ignores the session time zone and never fails on malformed strings.

Operators work on integer epoch seconds and format them as strings only for output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.columns import as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK_DAYS = 7

# Maximum clock skew between device and broker for a streaming event to be trusted.
CLOCK_TOLERANCE = 10 * MINUTE

# The only accepted timestamp format is yyyy-MM-dd HH:mm:ss. Year 0 is not a valid calendar year.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_second(timestamp_str: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string into epoch seconds, or null if it is invalid."""
    timestamp_str = as_column(timestamp_str)
    elapsed = timestamp_str.try_cast("timestamp_ntz") - _epoch()
    return F.when(timestamp_str.rlike(_TIMESTAMP_PATTERN), elapsed.cast("bigint"))


def format_epoch_time(seconds: Column | str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return (_epoch() + as_column(seconds) * F.expr("INTERVAL '1' SECOND")).cast(
        "string"
    )


def format_epoch_day(seconds: Column | str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd``."""
    return F.date_from_unix_date(F.floor(as_column(seconds) / DAY).cast("int")).cast(
        "string"
    )


def day_start(day: Column | str) -> Column:
    """Return the start of a ``yyyy-MM-dd`` day in epoch seconds."""
    return F.unix_date(as_column(day).try_cast("date")).cast("bigint") * DAY


def floor_to(seconds: Column | str, step: int) -> Column:
    """Round epoch seconds down to a multiple of ``step``, including for times before 1970."""
    seconds = as_column(seconds)
    return seconds - F.pmod(seconds, F.lit(step))


def hour_of_day(seconds: Column | str) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return F.floor(F.pmod(as_column(seconds), F.lit(DAY)) / HOUR).cast("int")


def utc_day(timestamp: Column | str) -> Column:
    """Format the UTC date of a timestamp as ``yyyy-MM-dd``."""
    return format_epoch_day(F.unix_seconds(timestamp))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC, keeping any fractional seconds without trailing zeros."""
    elapsed = F.unix_micros(timestamp) * F.expr("INTERVAL '0.000001' SECOND")
    return (_epoch() + elapsed).cast("string")


def is_within_clock_tolerance(
    seconds: Column | str, received_at: Column | str
) -> Column:
    """Return true if epoch seconds are within CLOCK_TOLERANCE of a timestamp; false for null."""
    skew_micros = F.abs(as_column(seconds) * 1_000_000 - F.unix_micros(received_at))
    return (skew_micros <= CLOCK_TOLERANCE * 1_000_000).eqNullSafe(True)
