"""Date windows and the recurring loads that use them."""

from __future__ import annotations

import calendar
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull, lit, sequence

from daybook.functions.text import quoted
from daybook.layouts import EVENT_REPORT, SESSION_REPORT, Report

# Default as-of date for functions that run on a data directory. The library never reads the system
# clock: a run that crosses midnight must delete and load the same days.
DEFAULT_AS_OF = date(2024, 1, 30)


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"The window starts after its end: {self}")

    @classmethod
    def trailing(cls, as_of: date, days_back: int) -> DateWindow:
        """Return the window covering ``as_of`` and the preceding ``days_back`` days."""
        return cls(as_of - timedelta(days=days_back), as_of)

    @classmethod
    def month_of(cls, as_of: date) -> DateWindow:
        """Return the full calendar month containing ``as_of``, including later dates."""
        _, n_days = calendar.monthrange(as_of.year, as_of.month)
        return cls(
            date(as_of.year, as_of.month, 1), date(as_of.year, as_of.month, n_days)
        )

    def __str__(self) -> str:
        return f"{self.first} to {self.last}"

    def __contains__(self, day: date | None) -> bool:
        return day is not None and self.first <= day <= self.last

    def covers(self, column: str) -> Column:
        """Return a predicate for a date or timestamp column being in the window; false for null."""
        bounds = f"DATE '{self.first}' AND DATE '{self.last}'"
        return isnotnull(column) & expr(
            f"CAST({quoted(column)} AS DATE) BETWEEN {bounds}"
        )

    def days(self) -> Column:
        """Return the window's dates as an array column."""
        return sequence(lit(self.first), lit(self.last))


@dataclass(frozen=True)
class Load:
    """Configuration for a recurring load: the report and date window to request.

    A strict load treats non-object content as a failure rather than as a day with no data.
    """

    name: str
    report: Report
    window: Callable[[date], DateWindow]
    strict: bool = False

    @property
    def status_column(self) -> str:
        return "strict_status" if self.strict else "status"


SESSIONS_LOAD = Load(
    "sessions", SESSION_REPORT, partial(DateWindow.trailing, days_back=7)
)
ROLLING_LOAD = Load("rolling", EVENT_REPORT, partial(DateWindow.trailing, days_back=6))
MONTHLY_LOAD = Load("monthly", EVENT_REPORT, DateWindow.month_of, strict=True)
LOADS = (SESSIONS_LOAD, ROLLING_LOAD, MONTHLY_LOAD)
