"""Ingest certificates into the bronze layer as JSON pages under ``dpe/DEPT/``, and read them back."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    format_string,
    regexp_extract,
    struct,
    to_json,
    zeroifnull,
)

from homelake.domain import CERT_FIELDS, STUDY_DEPTS, STUDY_END, STUDY_START
from homelake.functions.dates import parse_iso_day
from homelake.functions.numbers import sum_or_zero
from homelake.operators.frames import create_local_df
from homelake.operators.numbering import number_rows
from homelake.session import materialize_summary, materialize
from homelake.sources.cert_json import explode_page_records, parse_pages
from homelake.sources.files import utc_timestamp, read_whole_files, write_named_files
from homelake.sources.storage import Folder
from homelake.sources.tables import Table

log = logging.getLogger(__name__)

MAX_PAGE_SIZE = 10_000
_DEPT = "tv016_departement_code"
_NUMBERING_BLOCKS = 4096


def failed_pages_table(spark: SparkSession, bronze_dir: str) -> Table:
    """Return the table of pages that failed to write in the last run, with their error messages."""
    return Table(
        spark,
        f"{bronze_dir}/rejected/pages",
        "page_key string, outcome string, message string",
    )


def land_pages(pages: DataFrame, bronze_dir: str) -> int:
    """Write each ``page_body`` to its ``page_key``, skipping pages that already exist.

    Returns the number of pages that could not be written. These are recorded in ``failed_pages_table``.
    """
    documents = pages.selectExpr("page_key AS key", "page_body AS body")
    outcomes = write_named_files(documents, Folder(pages.sparkSession, bronze_dir))
    counts = Counter(dict(outcomes.groupBy("outcome").count().collect()))
    n_failed = counts["refused"] + counts["failed"]
    failed_pages = failed_pages_table(pages.sparkSession, bronze_dir)
    log.log(
        logging.WARNING if n_failed else logging.INFO, "Landing pages: %s", dict(counts)
    )
    if n_failed or failed_pages.folder.exists():
        failed_pages.overwrite(
            outcomes.filter("message IS NOT NULL").withColumnRenamed("key", "page_key")
        )
    return n_failed


def read_landed_pages(
    spark: SparkSession, bronze_dir: str, depts: Sequence[str] = STUDY_DEPTS
) -> DataFrame:
    """Read the bronze pages for ``depts`` with the schema of the ``cert_pages`` table."""
    files = read_whole_files(
        Folder(spark, bronze_dir), [f"dpe/{dept}" for dept in depts]
    )
    return files.toDF("page_key", "landed_at", "page_body")


def ingest_certs(
    register: DataFrame,
    bronze_dir: str,
    depts: Sequence[str] = STUDY_DEPTS,
    start: date = STUDY_START,
    end: date = STUDY_END,
    page_size: int = MAX_PAGE_SIZE,
) -> DataFrame:
    """Ingest the certificates for ``depts`` issued between ``start`` and ``end``, preserving their raw values.

    Only records missing from bronze are written, and source duplicates are preserved. Reruns are therefore
    idempotent, an interrupted run resumes where it stopped, and new source records only add new pages. Returns a
    per-department summary of the bronze records for the period.
    """
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be between 1 and {MAX_PAGE_SIZE}")
    spark = register.sparkSession
    in_scope = col(_DEPT).isin(*depts) & _issued_on().between(start, end)

    def extract_records(pages: DataFrame) -> DataFrame:
        return explode_page_records(parse_pages(pages)).filter(in_scope)

    to_ingest = register.filter(in_scope).select(*CERT_FIELDS)
    existing_pages = read_landed_pages(spark, bronze_dir, depts)
    if not existing_pages.isEmpty():
        to_ingest = to_ingest.exceptAll(
            extract_records(existing_pages).select(*CERT_FIELDS)
        )
    if n_failed := land_pages(
        _paginate(to_ingest, existing_pages, page_size), bronze_dir
    ):
        raise OSError(
            f"{n_failed} pages could not be landed; see {failed_pages_table(spark, bronze_dir).path}"
        )

    per_dept = _summarize_ingestion(
        extract_records(read_landed_pages(spark, bronze_dir, depts)), depts
    )
    rows = per_dept.collect()
    for row in rows:
        log.info(
            "Department %s: %d certificates on %d pages",
            row.dept,
            row.n_records,
            row.n_pages,
        )
    log.info(
        "In all: %d certificates on %d pages",
        sum(r.n_records for r in rows),
        sum(r.n_pages for r in rows),
    )
    return create_local_df(spark, rows, per_dept.schema)


def _issued_on() -> Column:
    return parse_iso_day("date_etablissement_dpe")


def _paginate(
    records: DataFrame, existing_pages: DataFrame, page_size: int
) -> DataFrame:
    """Split records into pages, continuing each department's numbering from its last existing page.

    Records are split within each partition and pages are numbered in blocks, which avoids sorting or collecting an
    entire department. The checkpoint fixes the page boundaries so that a retried task writes the same page.
    """
    page_id = expr(f"monotonically_increasing_id() div {page_size}")
    paged = materialize(
        records.sortWithinPartitions(_DEPT).withColumns(
            {"dept": col(_DEPT), "sheet": page_id}
        )
    )

    key_pattern = r"^dpe/([^/]+)/dpe_batch_([0-9]{1,15})_"
    last_page_numbers = existing_pages.groupBy(
        regexp_extract("page_key", key_pattern, 1).alias("dept")
    ).agg(
        F.max(regexp_extract("page_key", key_pattern, 2).try_cast("bigint")).alias(
            "last_number"
        )
    )
    page_ids = paged.selectExpr(
        "dept", "sheet", f"pmod(xxhash64(sheet), {_NUMBERING_BLOCKS}) AS block"
    ).distinct()
    ranked = number_rows(materialize_summary(page_ids), ["dept"], ["sheet"], "rank")
    page_number = zeroifnull("last_number") + col("rank") + 1
    page_key = format_string(
        f"dpe/%s/dpe_batch_%04d_{utc_timestamp()}.json", "dept", page_number
    )
    page_keys = ranked.join(last_page_numbers, "dept", "left").withColumn(
        "page_key", page_key
    )

    body = to_json(collect_list(struct(*CERT_FIELDS)), {"ignoreNullFields": "false"})
    return (
        paged.groupBy("dept", "sheet")
        .agg(body.alias("page_body"))
        .join(page_keys, ["dept", "sheet"])
    )


def _summarize_ingestion(records: DataFrame, depts: Sequence[str]) -> DataFrame:
    page_stats = records.groupBy(col(_DEPT).alias("dept"), "page_key").agg(
        count("*").alias("n_records"),
        F.min(_issued_on()).alias("first"),
        F.max(_issued_on()).alias("last"),
    )
    requested_depts = create_local_df(
        records.sparkSession, [(dept,) for dept in set(depts)], "dept string"
    )
    return (
        requested_depts.unionByName(page_stats, allowMissingColumns=True)
        .groupBy("dept")
        .agg(
            sum_or_zero("n_records").alias("n_records"),
            F.min("first").alias("first_issued"),
            F.max("last").alias("last_issued"),
            count("page_key").alias("n_pages"),
        )
    )
