"""Arithmetic on local timestamps (``timestamp_ntz``).

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` apply the session time zone, which shifts
local timestamps around DST transitions. These helpers use interval arithmetic to avoid that.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hour,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    minute,
    to_date,
)


def start_of_day(day: Column) -> Column:
    """Return midnight at the start of the given date."""
    return day.cast("timestamp_ntz")


def floor_minutes(timestamp: Column, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes`` since midnight."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    bucket_start = minute_of_day - minute_of_day % minutes
    return start_of_day(to_date(timestamp)) + make_dt_interval(mins=bucket_start)


def interval_to_seconds(interval: Column) -> Column:
    """Convert a day-time interval to fractional seconds."""
    return interval.cast("decimal(24,6)").cast("double")


def is_on_days(column: str, days: Collection[date | None]) -> Column:
    """Return whether a date or timestamp column falls on any of ``days``; None matches null."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(filter(None, days)))
    matches_date = (
        expr(f"CAST(`{column}` AS DATE) IN ({date_literals})")
        if date_literals
        else lit(False)
    )
    return (
        isnull(column) | matches_date
        if None in days
        else isnotnull(column) & matches_date
    )
