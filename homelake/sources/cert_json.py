"""Parse certificate pages. Each page is a JSON array of objects whose fields are all read as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    concat,
    exists,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    posexplode,
    regexp_replace,
    size,
    when,
    zeroifnull,
)

from homelake.domain import CERT_FIELDS
from homelake.operators.frames import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# The envelope wraps the page and a trailing sentinel under a key chosen to avoid collisions with page content.
_ENVELOPE_KEY = "homelake_page_envelope"
_ENVELOPE_SCHEMA = f"{_ENVELOPE_KEY} array<array<map<string, string>>>, damage string"
_OPENING = f'{{"{_ENVELOPE_KEY}":['
_CLOSING = f',[{{"{_ENVELOPE_KEY}":"end"}}]]}}'

# Matches numbers whose text may change in a round trip through a double, such as 1.50 or 12345678.0.
_LOSSY_NUMBER_PATTERN = r":\s*+(?:-0|-?[0-9]{8,}+\.|-?[0-9]++\.[0-9]{2})"
# Skips strings and punctuation (group 1) and captures the next numeric JSON value (group 2).
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}\]])"
)


def _quote_numbers(body: Column) -> Column:
    """Quote numeric values on the rare pages where the JSON parser could change their digits."""
    return when(
        body.rlike(_LOSSY_NUMBER_PATTERN),
        regexp_replace(body, _NEXT_NUMBER_PATTERN, '$1"$2"'),
    ).otherwise(body)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``page_body`` with ``records``, an array of maps that is null for an unreadable page.

    Maps distinguish null fields from missing ones. On its own, ``from_json`` ignores trailing text and
    returns partial results for malformed input, so the body is wrapped in an envelope that must parse
    completely.
    """
    body = _quote_numbers(col("page_body"))
    envelope = from_json(
        concat(lit(_OPENING), body, lit(_CLOSING)),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    content = col(f"envelope.{_ENVELOPE_KEY}")
    records = get(content, 0)
    sentinel = get(get(content, 1), 0)[_ENVELOPE_KEY]
    is_fully_parsed = (
        isnull("envelope.damage") & (size(content) == 2) & (sentinel == "end")
    )
    is_readable = is_fully_parsed & forall(records, isnotnull)
    parsed = evaluate_once(
        pages.withColumn("envelope", envelope).drop("page_body"), "envelope"
    )
    return parsed.withColumn("records", when(is_readable, records)).drop("envelope")


def any_record_has_field(field: str) -> Column:
    """Check whether any record in a parsed page contains ``field``, even with a null value."""
    return exists("records", lambda record: map_contains_key(record, field))


def with_page_status(parsed: DataFrame) -> DataFrame:
    """Add ``n_records``, ``missing_fields`` (absent from every record) and ``status`` to each parsed page."""
    missing_field_exprs = [
        when(any_record_has_field(field), None).otherwise(field)
        for field in sorted(CERT_FIELDS)
    ]
    n_missing = size("missing_fields")
    status = (
        when(col("records").isNull(), "unreadable")
        .when(col("n_records") == 0, "empty")
        .when(n_missing == len(CERT_FIELDS), "no_fields")
        .when(n_missing > 0, "partial")
        .otherwise("complete")
    )
    pages_with_stats = parsed.withColumns(
        {
            "n_records": zeroifnull(array_size("records")).cast("bigint"),
            "missing_fields": array_compact(array(*missing_field_exprs)),
        }
    )
    return pages_with_stats.withColumn("status", status)


def explode_page_records(parsed: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per record, with ``page_key``, a 1-based ``record_no`` and the raw fields."""
    return parsed.select(
        "page_key", posexplode("records").alias("position", "record")
    ).select(
        "page_key",
        (col("position") + 1).alias("record_no"),
        *(col("record")[field].alias(field) for field in CERT_FIELDS),
    )
