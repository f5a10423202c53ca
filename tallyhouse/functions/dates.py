"""Strict date parsing and date arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = r"\d{2}:\d{2}:\d{2}"
ISO_DATETIME_PATTERN = rf"\A{_DATE}(?:[T ]{_TIME}(?:\.\d{{1,6}})?)?\z"
UTC_TIMESTAMP_PATTERN = rf"\A{_DATE}T{_TIME}Z\z"


def iso_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time as ``timestamp_ntz``; null if invalid.

    A plain cast is too lenient: it accepts ``2024`` and ``2024-1-5 junk`` as dates.
    """
    return F.when(text.rlike(ISO_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` as a ``timestamp_ntz`` in UTC; null if invalid."""
    return F.when(
        text.rlike(UTC_TIMESTAMP_PATTERN),
        F.btrim(text, F.lit("Z")).try_cast("timestamp_ntz"),
    )


def format_month(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.date_format(timestamp.cast("date"), "yyyy-MM")


def current_month() -> Column:
    """Return the current month as ``yyyy-MM``."""
    return format_month(F.localtimestamp())


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(timestamp.cast("date"), "month")


def week_start(timestamp: Column) -> Column:
    """Return the first day of the week (Monday)."""
    return F.trunc(timestamp.cast("date"), "week")


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to whole seconds."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + (timestamp - midnight).cast("bigint").cast("interval second")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds between two ``timestamp_ntz`` values, including the fractional part."""
    return (end - start).cast("decimal(18,6)").cast("double")


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the days between two ``timestamp_ntz`` values, floored: minus one hour gives -1."""
    calendar_days = F.datediff(end, start)
    last_day_incomplete = start + F.make_dt_interval(days=calendar_days) > end
    return calendar_days - last_day_incomplete.cast("bigint")
