"""Data quality checks for the raw certificate pages."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline_outer,
    nullif,
    sha2,
    struct,
    unhex,
    when,
)

from homelake.domain import CERT_FIELDS, CLASS_FIELD_SPELLINGS
from homelake.functions.numbers import percent
from homelake.functions.ratings import is_rated
from homelake.functions.text import strip
from homelake.operators.frames import unpivot_row
from homelake.operators.joins import join_salted
from homelake.session import materialize
from homelake.sources.cert_json import (
    any_record_has_field,
    parse_pages,
    with_page_status,
)

log = logging.getLogger(__name__)

# Placeholder strings that represent a missing value in a page.
NULL_LIKE_VALUES = ("", "NA")


def _log_page_warning(pages: DataFrame, problem: str) -> None:
    n_pages, sample_key = pages.agg(count("*"), F.min("page_key")).first()
    if n_pages:
        log.warning("%d certificate pages %s, such as %s", n_pages, problem, sample_key)


def profile_page_fields(pages: DataFrame) -> DataFrame:
    """Count the records where a field is absent and those where it is null-like, per page and field.

    Unreadable pages are logged and skipped; ``audit_pages`` lists them all.
    """
    checks = {
        "n_null_like": f"map_contains_key(record, '{{0}}') AND coalesce(record['{{0}}'], '') IN {NULL_LIKE_VALUES}",
        "n_absent": "NOT map_contains_key(record, '{0}')",
    }
    count_exprs = (
        f"count_if({checks[name].format(field)}) AS {name}_{field}"
        for name in checks
        for field in CERT_FIELDS
    )
    records = parse_pages(pages).selectExpr(
        "page_key",
        "bigint(array_size(records)) AS n_records",
        "explode_outer(records) AS record",
    )
    counts = materialize(
        records.groupBy("page_key", "n_records").agg(*map(expr, count_exprs))
    )
    _log_page_warning(counts.filter("n_records IS NULL"), "are unreadable")

    per_field = unpivot_row(
        "field",
        {
            field: {name: col(f"{name}_{field}") for name in checks}
            for field in CERT_FIELDS
        },
    )
    null_like_pct = percent("n_null_like", "n_records", 1).alias("null_like_pct")
    unpivoted = counts.filter("n_records > 0").select(
        "page_key", "n_records", per_field
    )
    return unpivoted.select("page_key", "field", "n_records", *checks, null_like_pct)


def discover_fields(pages: DataFrame) -> DataFrame:
    """List every record field, known or not, with its null-like count and when it was first and last seen.

    This exposes schema drift such as new or renamed fields. A key duplicated within a record counts once, with its
    last value. Unreadable pages are logged and skipped.
    """
    is_last = "(entry, at) -> at + array_position(reverse(map_keys(record)), entry.key) = size(record)"
    has_duplicate_keys = "size(array_distinct(map_keys(record))) < size(record)"
    deduplicated_entries = f"if({has_duplicate_keys}, filter(map_entries(record), {is_last}), map_entries(record))"
    records = parse_pages(pages).selectExpr(
        "page_key",
        "landed_at",
        "records IS NULL AS is_unreadable",
        "explode_outer(records) AS record",
    )
    per_page = materialize(
        records.select(
            "*", inline_outer(expr(deduplicated_entries)).alias("field", "value")
        )
        .groupBy("page_key", "landed_at", "is_unreadable", "field")
        .agg(
            count("*").alias("n_records"),
            expr(f"count_if(coalesce(value, '') IN {NULL_LIKE_VALUES}) AS n_null_like"),
        )
    )
    _log_page_warning(per_page.filter("is_unreadable"), "are unreadable")
    return (
        per_page.filter("field IS NOT NULL")
        .groupBy("field", col("field").isin(*CERT_FIELDS).alias("is_known"))
        .agg(
            count("*").alias("n_pages"),
            *(F.sum(name).alias(name) for name in ("n_records", "n_null_like")),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
            F.min(struct("landed_at", "page_key"))["page_key"].alias("first_page"),
        )
    )


def audit_pages(pages: DataFrame) -> DataFrame:
    """Report each page's status, record count and missing fields, and the earlier page it exactly duplicates, if any.

    Bodies are compared by their SHA-256 digest, so they are read once and never shuffled.
    """
    with_digest = pages.withColumn("digest", unhex(sha2("page_body", 256)))
    audited = materialize(with_page_status(parse_pages(with_digest)).drop("records"))
    originals = audited.groupBy("digest").agg(
        F.min(struct("landed_at", "page_key")).alias("original")
    )
    with_original = join_salted(audited, originals, ["digest"], row_id="page_key")
    copy_of = nullif("original.page_key", "page_key")
    return with_original.select(
        "page_key", "status", "n_records", "missing_fields", copy_of.alias("copy_of")
    )


def count_classes_by_field_alias(pages: DataFrame) -> DataFrame:
    """Count records and pages per energy class and source field alias.

    Each page is read using the first known alias it contains. This shows how many ratings the silver load
    loses to misspelt field names. Pages with no class field are logged.
    """
    class_field = coalesce(
        *(when(any_record_has_field(name), name) for name in CLASS_FIELD_SPELLINGS)
    )
    per_page = materialize(
        parse_pages(pages)
        .filter("records IS NOT NULL")
        .withColumn("class_field", class_field)
        .withColumn(
            "text",
            expr("explode_outer(transform(records, record -> record[class_field]))"),
        )
        .withColumn("energy_class", strip("text"))
        .withColumn(
            "energy_class", when(is_rated(), col("energy_class")).otherwise("other")
        )
        .groupBy("page_key", "class_field", "energy_class")
        .count()
    )
    _log_page_warning(per_page.filter("class_field IS NULL"), "have no class field")
    return (
        per_page.filter("class_field IS NOT NULL")
        .groupBy("class_field", "energy_class")
        .agg(F.sum("count").alias("n_records"), count("*").alias("n_pages"))
    )
