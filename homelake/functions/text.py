"""Cleaning and splitting of raw text fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull

# Strings that represent a missing value in the sales data.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "None", "null", "NULL")

# Possessive quantifiers keep Java's regex engine from recursing on fields of thousands of characters.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def strip(col_name: str) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks.

    Trimming a character set is expensive and few values need it, so a cheap check of both ends runs first.
    """
    has_trailing_space = " OR ".join(
        f"endswith({col_name}, '{char}')" for char in (" ", r"\t", r"\r", r"\n")
    )
    return expr(
        rf"if({col_name} < '!' OR {has_trailing_space}, btrim({col_name}, ' \t\r\n'), {col_name})"
    )


def is_blank(col_name: str) -> Column:
    """Check whether the string is empty or contains only whitespace."""
    return expr(rf"{col_name} NOT RLIKE r'[^ \t\r\n]'")


def null_if_token(col_name: str) -> Column:
    """Replace values in ``NULL_TOKENS`` with null."""
    return expr(f"if({col_name} IN {NULL_TOKENS}, NULL, {col_name})")


def is_missing(col_name: str) -> Column:
    """Check whether the raw field is null or matches one of ``NULL_TOKENS`` after trimming."""
    return isnull(col_name) | strip(col_name).isin(*NULL_TOKENS)


def normalize_code(col_name: str) -> Column:
    """Strip the ``.0`` suffix left on a code by float conversion; empty strings become null."""
    return expr(
        rf"""CASE WHEN endswith({col_name}, '.0') AND {col_name} RLIKE r'^[0-9]+\.0\z' THEN substring_index({col_name}, '.', 1)
                  WHEN {col_name} NOT IN ('', '.0') THEN {col_name} END"""
    )


def normalize_category(col_name: str, categories: Sequence[str]) -> Column:
    """Map exact, uppercase or lowercase matches to their entry in ``categories``; other values become null."""
    cases = (
        f"WHEN {col_name} IN {(category, category.upper(), category.lower())} THEN '{category}'"
        for category in categories
    )
    return expr(f"CASE {' '.join(cases)} END")


def parse_decimal(col_name: str) -> Column:
    """Parse a number with a decimal comma or point, ignoring surrounding whitespace.

    Values with units, exponents or thousands separators return null. Most values are whole numbers, which take
    the fast path in the first branch.
    """
    return expr(
        rf"""CASE WHEN {col_name} RLIKE r'^\d{{1,15}}(?:,00)?\z' THEN double(bigint(substring_index({col_name}, ',', 1)))
                  WHEN {col_name} RLIKE r'^[ \t\r\n]*-?\d+(?:[.,]\d+)?[ \t\r\n]*\z' THEN double(replace({col_name}, ',', '.'))
             END"""
    )


def split_fields(col_name: str) -> Column:
    """Split a line on ``|``, except inside a field that is fully enclosed in double quotes.

    Quotes are preserved so that ``unquote`` only has to run on the fields actually used.
    """
    quote_aware_split = (
        rf"regexp_extract_all({col_name} || '|', r'({_QUOTED_FIELD}|[^|]*+)\|', 1)"
    )
    return expr(
        rf"""if(contains({col_name}, '"'), {quote_aware_split}, split({col_name}, r'\|'))"""
    )


def unquote(col_name: str) -> Column:
    """Unquote and unescape a field if it is fully enclosed in double quotes. Empty fields become null."""
    return expr(_unquote_sql(col_name))


def unquote_all(col_name: str) -> Column:
    """Apply ``unquote`` to every element of an array column."""
    return expr(f"transform({col_name}, field -> {_unquote_sql('field')})")


def _unquote_sql(field: str) -> str:
    return rf"""CASE WHEN {field} IN ('', '""') THEN NULL
                     WHEN startswith({field}, '"') AND {field} RLIKE r'^{_QUOTED_FIELD}\z'
                     THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
                     ELSE {field} END"""


def build_commune_code(dept_col: str, commune_col: str) -> Column:
    """Build the national commune code used by certificates from the department and local commune codes."""
    return expr(
        f"left({dept_col}, 2) || if(length({commune_col}) < 3, lpad({commune_col}, 3, '0'), {commune_col})"
    )
