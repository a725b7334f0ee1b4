"""Strict parsers for the string fields that devices send.

Spark's built-in casts are lenient: they accept padding, partial dates and words such as "yes".
These parsers accept one format each and return null for anything else, so malformed input
neither fails a job nor gets coerced to a plausible value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, rlike, when

# yyyy-MM-dd. Year 0000 is invalid.
_DAY = r"(?!0000)\d{4}-\d{2}-\d{2}"
DAY_PATTERN = rf"\A({_DAY})\z"
# An ISO-8601 timestamp. The capture group holds the local date and time, without the offset.
TIME_PATTERN = rf"\A({_DAY}T\d\d:\d\d:\d\d(?:\.\d{{1,6}})?)(?:Z|[+-]\d\d:\d\d)?\z"
INTEGER_PATTERN = r"\A([+-]?\d+)\z"
TRUE_PATTERN = r"(?i)\A(?:true|t|1)\z"
FALSE_PATTERN = r"(?i)\A(?:false|f|0)\z"


def read_time(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp as ``timestamp_ntz``. The offset is dropped, not applied.

    A visit is attributed to a day and month in the branch's local time, regardless of the
    Spark session time zone.
    """
    return regexp_extract(text, TIME_PATTERN, 1).try_cast("timestamp_ntz")


def read_day(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` string as a date."""
    return regexp_extract(text, DAY_PATTERN, 1).try_cast("date")


def read_integer(text: Column | str) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return regexp_extract(text, INTEGER_PATTERN, 1).try_cast("int")


def read_flag(text: Column | str) -> Column:
    """Parse ``true``/``t``/``1`` or ``false``/``f``/``0`` as a boolean, ignoring case."""
    return when(rlike(text, lit(FALSE_PATTERN)), False).when(
        rlike(text, lit(TRUE_PATTERN)), True
    )
