"""Date and look-back window helpers. Timestamps are wall-clock times without a time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

Day = date | str | None

# Default run date for jobs called from Python, and the look-back window for recent data.
# The command line and settings files default to the current date.
DEFAULT_DAY = date(2018, 7, 15)
LOOK_BACK_DAYS = 10


def resolve_day(day: Day = None) -> date:
    """Convert ``day`` to a date. Strings are parsed as ``yyyy-mm-dd``, and ``None`` means the current date."""
    if day is None:
        return date.today()
    return date.fromisoformat(day) if isinstance(day, str) else day


def window_bounds(day: Day = None, look_back_days: int = 0) -> tuple[date, date]:
    """Return the half-open range ``[start, end)`` covering ``day`` and the previous ``look_back_days`` days."""
    last_day = resolve_day(day)
    return last_day - timedelta(days=look_back_days), last_day + timedelta(days=1)


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def within_days(
    day: Day = None, look_back_days: int = 0, timestamp_col: str = "create_time"
) -> Column:
    """Check whether ``timestamp_col`` falls on ``day`` or in the previous ``look_back_days`` days.

    A range filter on the raw column allows predicate pushdown to files and databases.
    """
    start, end = window_bounds(day, look_back_days)
    return (F.col(timestamp_col) >= start_of_day(start)) & (
        F.col(timestamp_col) < start_of_day(end)
    )


def to_day_column(timestamp_col: str = "create_time") -> Column:
    """Convert ``timestamp_col`` to a date column named ``day``."""
    return F.to_date(timestamp_col).alias("day")
