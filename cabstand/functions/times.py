"""Helpers for dates and timezone-naive timestamps.

Trip timestamps are ``timestamp_ntz``. ``date_trunc``, ``date_format`` and ``timestampdiff``
convert such values to the session time zone, which shifts them around daylight saving time (DST)
transitions, so this module avoids those functions.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Casts validate calendar dates but accept many formats and year 0. These patterns are stricter.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN} \d\d:\d\d:\d\d"


def wall_clock(moment: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the Python and session time zones."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used to timestamp new rows."""
    return datetime.now(UTC).replace(tzinfo=None)


def parse_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``; null for other formats and invalid timestamps."""
    return F.when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def parse_date(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd``; null for other formats and invalid dates."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def format_time(name: str) -> Column:
    """Format a timestamp column as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(F.col(name).cast("string"), ".", 1)


def truncate_to_seconds(name: str) -> Column:
    """Truncate a timestamp column to whole seconds."""
    midnight = day_of(name).cast("timestamp_ntz")
    return midnight + (F.col(name) - midnight).cast("bigint").cast("interval second")


def day_of(name: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(name).cast("date")


def month_of(name: str) -> Column:
    """Truncate a timestamp or date column to the first day of its month."""
    return F.trunc(day_of(name), "month")


def is_on_dates(name: str, dates: list[date]) -> Column:
    """Check if a timestamp or date falls on any of ``dates``, with bounds for Parquet pushdown."""
    if not dates:
        return F.lit(False)
    upper_bound = datetime.combine(max(dates), datetime.max.time())
    in_range = F.col(name).between(wall_clock(min(dates)), wall_clock(upper_bound))
    # A SQL string needs one Py4J call for the whole list; Column.isin needs several per date.
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return in_range & F.expr(f"CAST(`{name}` AS DATE) IN ({date_literals})")
