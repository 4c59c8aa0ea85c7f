"""UTC date and time functions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = datetime.fromtimestamp(0, UTC)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Date format used in notices and exports.
DATE_FORMAT = "MM-dd-yyyy"


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)


def day_end(day: date) -> datetime:
    """Return the exclusive end of ``day``, which is midnight UTC of the next day."""
    return start_of_day(day + timedelta(days=1))


def get_max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum of a timestamp column in UTC, regardless of the system time zone."""
    (micros,) = df.agg(F.unix_micros(F.max(column))).first()
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def period_index(instant: Column | str, seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing ``instant``."""
    return F.floor(F.unix_seconds(instant) / seconds)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(instant, SECONDS_PER_DAY).cast("int"))


def days_since(instant: Column | str, as_of: date) -> Column:
    """Count calendar days from a timestamp's UTC date to ``as_of``; negative for later dates."""
    return F.datediff(F.lit(as_of), utc_day(instant))


def in_date_range(column: str, start_date: date, end_date: date) -> Column:
    """Check that a timestamp is in an inclusive UTC date range, allowing predicate pushdown."""
    instant = F.col(column)
    return (instant >= F.lit(start_of_day(start_date))) & (
        instant < F.lit(day_end(end_date))
    )


def add_hours(instant: Column | str, hours: int) -> Column:
    """Add elapsed hours to a timestamp. Adding an interval would follow session DST changes."""
    return F.timestamp_micros(
        F.unix_micros(instant) + hours * SECONDS_PER_HOUR * 1_000_000
    )


def format_date(instant: Column | str) -> Column:
    """Format the UTC date of a timestamp as month-day-year."""
    return F.date_format(utc_day(instant), DATE_FORMAT)


def format_minute(instant: Column | str, clock_24_hours: bool = False) -> Column:
    """Format a timestamp in UTC to the minute. The 12-hour format omits AM/PM: 15:04 is 03:04."""
    hour = period_index(instant, SECONDS_PER_HOUR)
    display_hour = F.pmod(hour, 24) if clock_24_hours else F.pmod(hour - 1, 12) + 1
    minute = F.pmod(period_index(instant, 60), 60)
    hh, mm = (F.lpad(part.cast("string"), 2, "0") for part in (display_hour, minute))
    return F.concat(format_date(instant), F.lit(" "), hh, F.lit(":"), mm)
