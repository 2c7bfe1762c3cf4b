"""Date parsing and period labels. Nothing here depends on the session's time zone or parser policy."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    substring,
    timestamp_add,
    translate,
    unix_seconds,
)

# Matches years 1678 to 2261, which fit nanosecond timestamps so pandas can load every table. Dates outside
# this range are typos. The range also bounds the size of any group with one row per day or quarter.
_YEAR = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"


def parse_day_first(col_name: str) -> Column:
    """Parse day-first dates like ``07/01/2020`` and ``7/1/2020``; other formats and invalid dates return null."""
    return _parse_date_if_matches(
        col_name,
        rf"\d\d?/\d\d?/{_YEAR}",
        f"array_join(reverse(split({col_name}, '/')), '-')",
    )


def parse_iso_day(col_name: str) -> Column:
    """Parse ISO dates like ``2020-01-07``; timestamps, other formats and invalid dates return null."""
    return _parse_date_if_matches(col_name, rf"{_YEAR}-\d\d-\d\d", col_name)


def _parse_date_if_matches(col_name: str, pattern: str, iso_expr: str) -> Column:
    return expr(
        rf"if({col_name} RLIKE r'^{pattern}\z', try_cast({iso_expr} AS date), NULL)"
    )


def quarter_label(col_name: str) -> Column:
    """Return a label like ``2020Q1``, or an empty string for a null date. Labels sort chronologically.

    The label is non-nullable, so Spark infers no not-null filter on joins, which would compute it twice.
    """
    return expr(
        f"concat_ws('Q', string(year({col_name})), elt(quarter({col_name}), '1', '2', '3', '4'))"
    )


def year_label(quarter: Column | str) -> Column:
    """Extract the year from a quarter label as a string."""
    return substring(quarter, 1, 4)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC, e.g. ``20210412_183059``."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = timestamp_add("SECOND", unix_seconds(timestamp), epoch)
    return translate(utc_ntz.cast("string"), " -:", "_")
