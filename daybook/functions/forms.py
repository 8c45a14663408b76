"""Validation and parsing of the text formats used by the report service.

A value is valid only if the entire string matches its format, with ASCII digits and no surrounding
characters. These functions never raise on malformed text, so one bad value cannot fail a job.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    concat,
    concat_ws,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, DecimalType, LongType, TimestampNTZType

DAY_FORMAT = "dd/MM/yyyy"

_COMMON_DAY_MONTH = r"(?:0[1-9]|1\d|2[0-8])/(?:0[1-9]|1[0-2])"
_MONTH_END = r"(?:29|30)/(?:0[13-9]|1[0-2])|31/(?:0[13578]|1[02])"
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = rf"29/02/(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_VALID_DATE = rf"(?:(?:{_COMMON_DAY_MONTH}|{_MONTH_END})/(?!0000)\d\d\d\d|{_LEAP_DAY})"


@dataclass(frozen=True)
class TextFormat:
    """A validation pattern and the conversion from matching text to a typed value.

    ``convert`` assumes the text is valid; ``parse`` validates it first.
    """

    data_type: DataType
    pattern: str
    convert: Callable[[Column], Column]

    def accepts(self, text: Column) -> Column:
        """Return whether the text matches this format, or null for null input."""
        return text.rlike(rf"\A{self.pattern}\z")

    def parse(self, text: Column) -> Column:
        """Return the typed value, or null if the text is null or does not match this format."""
        return when(self.accepts(text), self.convert(text))


def _to_local_time(text: Column) -> Column:
    """Cast to ``timestamp_ntz`` via ISO format, which avoids time zones and DST gaps."""
    year = substring(text, 7, 4)
    month = substring(text, 4, 2)
    day = substring(text, 1, 2)
    iso = concat(concat_ws("-", year, month, day), substring(text, 11, 9))
    return iso.try_cast("timestamp_ntz")


def _to_seconds(text: Column) -> Column:
    hours = substring_index(text, ":", 1).try_cast("bigint")
    minutes = substring(text, -5, 2).try_cast("bigint")
    seconds = substring(text, -2, 2).try_cast("bigint")
    return hours * 3600 + minutes * 60 + seconds


# dd/MM/yyyy HH:mm:ss, zero-padded
TIME = TextFormat(
    TimestampNTZType(),
    rf"{_VALID_DATE} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    _to_local_time,
)
COUNT = TextFormat(LongType(), r"-?\d{1,18}", lambda text: text.try_cast("bigint"))
RATING = TextFormat(
    DecimalType(10, 2),
    r"-?\d{1,8}(?:\.\d{1,2})?",
    lambda text: text.try_cast("decimal(10,2)"),
)
# H:MM:SS, parsed to whole seconds; hours may exceed 24
DURATION = TextFormat(LongType(), r"\d{1,6}:[0-5]\d:[0-5]\d", _to_seconds)


def list_items(text: Column) -> Column:
    """Split on commas, trimming surrounding spaces and dropping empty items."""
    return regexp_extract_all(text, lit(r"[^, ](?:[^,]*[^, ])?"), 0)


def explode_adjacent_pairs(array_col: str, source_col: str, target_col: str) -> Column:
    """Explode an array column into one row per pair of adjacent elements."""
    n_pairs = greatest(array_size(array_col) - 1, lit(0))
    pairs = arrays_zip(F.slice(array_col, 1, n_pairs), F.slice(array_col, 2, n_pairs))
    return inline(pairs).alias(source_col, target_col)
