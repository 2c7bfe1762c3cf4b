"""Entry points for the bronze jobs and raw readers, run on a directory of input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from homelake.domain import STUDY_DEPTS, STUDY_END, STUDY_START
from homelake.plans.bronze.certs import MAX_PAGE_SIZE, ingest_certs
from homelake.plans.bronze.sales import land_sales_files
from homelake.session import new_scratch_path
from homelake.sources.cert_json import explode_page_records, parse_pages
from homelake.sources.registers import CERT_PAGES, CERT_RECORDS, DEED_FILES, DEED_LINES
from homelake.sources.sales_text import read_sales_rows


def ingest_sales_files(
    spark: SparkSession, data_dir: str, bronze_dir: str | None = None
) -> DataFrame:
    """Ingest the sales files by year and return one row per file with its landing key and size."""
    files = DEED_FILES.read(spark, data_dir)
    lines = DEED_LINES.read(spark, data_dir)
    return land_sales_files(
        files, lines, bronze_dir or new_scratch_path(spark, "bronze")
    ).drop("status", "message")


def ingest_cert_pages(
    spark: SparkSession,
    data_dir: str,
    bronze_dir: str | None = None,
    depts: Sequence[str] = STUDY_DEPTS,
    start: date = STUDY_START,
    end: date = STUDY_END,
    page_size: int = MAX_PAGE_SIZE,
) -> DataFrame:
    """Ingest the study's certificates as JSON pages and return one summary row per department."""
    register = CERT_RECORDS.read(spark, data_dir)
    return ingest_certs(
        register,
        bronze_dir or new_scratch_path(spark, "bronze"),
        depts,
        start,
        end,
        page_size,
    )


def read_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the sales files into raw fields, using each file's own header."""
    return read_sales_rows(
        DEED_FILES.read(spark, data_dir), DEED_LINES.read(spark, data_dir)
    )


def read_cert_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw fields of every record in the certificate pages that can be parsed."""
    return explode_page_records(parse_pages(CERT_PAGES.read(spark, data_dir)))
