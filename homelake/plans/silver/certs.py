"""Load the silver certificate table from the landed pages."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, transform

from homelake.domain import CERT_FIELDS, STUDY_DEPTS
from homelake.plans.silver.cleaning import CERT_SCHEMA, clean_certs
from homelake.plans.silver.layout import CERTS_FOLDER, SILVER_PARTITIONS
from homelake.session import cached, run_concurrently
from homelake.sources.cert_json import (
    explode_page_records,
    parse_pages,
    with_page_status,
)
from homelake.sources.tables import Table

log = logging.getLogger(__name__)

PAGE_CERT_SCHEMA = f"page_key string, record_no int, {CERT_SCHEMA}"


def get_certs_table(spark: SparkSession, silver_dir: str) -> Table:
    """Return the silver certificate table for page loads. Each row records its source page and position."""
    return Table(
        spark, f"{silver_dir}/{CERTS_FOLDER}", PAGE_CERT_SCHEMA, SILVER_PARTITIONS
    )


def get_invalid_pages_table(spark: SparkSession, silver_dir: str) -> Table:
    """Return the table of pages that were unreadable, empty or missing fields in the last load."""
    schema = "page_key string, status string, missing_fields array<string>"
    return Table(spark, f"{silver_dir}/rejected/pages", schema)


def parse_dept_pages(pages: DataFrame, depts: Sequence[str]) -> DataFrame:
    """Parse the pages landed for ``depts`` and add their status. Supports streaming DataFrames."""
    in_dept_folders = reduce(
        or_, (col("page_key").startswith(f"dpe/{dept}/") for dept in depts)
    )
    # Convert to structs: loads cache these pages, and a map would repeat every field name in every record.
    record_structs = transform(
        "records",
        lambda record: struct(*(record[field].alias(field) for field in CERT_FIELDS)),
    )
    return with_page_status(parse_pages(pages.filter(in_dept_folders))).withColumn(
        "records", record_structs
    )


def clean_page_records(parsed: DataFrame, depts: Sequence[str]) -> DataFrame:
    """Extract cleaned certificates for ``depts``, filtering on each record's department rather than its folder."""
    return clean_certs(explode_page_records(parsed), ["page_key", "record_no"]).filter(
        col("dept").isin(*depts)
    )


def load_certs(
    pages: DataFrame, silver_dir: str, depts: Sequence[str] = STUDY_DEPTS
) -> Table:
    """Rebuild silver certificates from the pages of ``depts``. Skip the write if there are no valid records."""
    spark = pages.sparkSession
    table = get_certs_table(spark, silver_dir)
    invalid_pages_table = get_invalid_pages_table(spark, silver_dir)

    with cached(parse_dept_pages(pages, depts)) as parsed:
        status_counts = dict(parsed.groupBy("status").count().collect())
        log.log(
            logging.WARNING if set(status_counts) - {"complete"} else logging.INFO,
            "Certificate pages: %s",
            status_counts,
        )
        certs = clean_page_records(parsed, depts)
        invalid_pages = parsed.filter("status != 'complete'")
        if certs.isEmpty():
            log.warning(
                "No certificate page is usable; nothing is written to %s", table.path
            )
        else:
            run_concurrently(
                spark,
                [
                    lambda: table.overwrite(certs),
                    lambda: invalid_pages_table.overwrite(invalid_pages),
                ],
            )
    return table
