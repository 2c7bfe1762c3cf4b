"""Entry points for the silver jobs, which read their input tables from ``data_dir``."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from homelake.domain import STUDY_DEPTS, STUDY_YEARS
from homelake.plans.bronze.sales import catalog_uploads
from homelake.plans.silver import cleaning
from homelake.plans.silver.certs import load_certs
from homelake.plans.silver.lots import build_whole_sales
from homelake.plans.silver.national import load_national
from homelake.plans.silver.sales import (
    load_sales,
    select_uploads,
    quarantine_sales,
    restate_sales,
)
from homelake.plans.silver.versions import (
    get_current_certs_table,
    merge_certs,
    with_merge_action,
)
from homelake.session import new_scratch_path
from homelake.sources.registers import (
    CERT_PAGES,
    CERT_RECORDS,
    DEED_FILES,
    DEED_LINES,
    DEED_RECORDS,
)

FIRST_LOAD_END = datetime(2021, 1, 1, tzinfo=timezone.utc)


def clean_sales(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return valid, typed sales register rows with price per square metre, period and commune code."""
    return cleaning.clean_sales(DEED_RECORDS.read(spark, data_dir), ["row_id", *keep])


def clean_certs(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return valid, typed certificate register rows with their period."""
    return cleaning.clean_cert_register(CERT_RECORDS.read(spark, data_dir), keep)


def silver_sales_load(
    spark: SparkSession,
    data_dir: str,
    silver_dir: str | None = None,
    years: Sequence[int] = STUDY_YEARS,
    depts: Sequence[str] = STUDY_DEPTS,
) -> DataFrame:
    """Load the study's silver sales from each year's first upload and return the stored rows."""
    uploads = catalog_uploads(DEED_FILES.read(spark, data_dir))
    lines = DEED_LINES.read(spark, data_dir)
    return load_sales(
        select_uploads(uploads, years),
        lines,
        silver_dir or new_scratch_path(spark, "silver"),
        depts,
    ).read()


def silver_certs_load(
    spark: SparkSession,
    data_dir: str,
    silver_dir: str | None = None,
    depts: Sequence[str] = STUDY_DEPTS,
) -> DataFrame:
    """Load the study's silver certificates from the landed pages and return the stored rows."""
    return load_certs(
        CERT_PAGES.read(spark, data_dir),
        silver_dir or new_scratch_path(spark, "silver"),
        depts,
    ).read()


def silver_national_load(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Load both cleaned registers into silver and return the row, file and byte counts per partition."""
    sales = DEED_RECORDS.read(spark, data_dir)
    certs = CERT_RECORDS.read(spark, data_dir)
    return load_national(sales, certs, silver_dir or new_scratch_path(spark, "silver"))


def silver_sales_restate(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Load each year's first upload, replace it with the latest, and return before and after totals per partition."""
    uploads = catalog_uploads(DEED_FILES.read(spark, data_dir))
    lines = DEED_LINES.read(spark, data_dir)
    table = load_sales(
        select_uploads(uploads), lines, silver_dir or new_scratch_path(spark, "silver")
    )
    return restate_sales(table, select_uploads(uploads, which="newest"), uploads, lines)


def sales_quarantine(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid sales register rows and return them with their rejection reasons."""
    return quarantine_sales(
        DEED_RECORDS.read(spark, data_dir),
        silver_dir or new_scratch_path(spark, "silver"),
    ).read()


def certs_upsert(
    spark: SparkSession,
    data_dir: str,
    silver_dir: str | None = None,
    first_load_end: datetime = FIRST_LOAD_END,
) -> DataFrame:
    """Run an initial load, upsert the later records, and return the current version of each certificate."""
    certs = clean_certs(spark, data_dir)
    table = get_current_certs_table(
        spark, silver_dir or new_scratch_path(spark, "silver")
    )
    merge_certs(table, certs.filter(col("updated_at") < first_load_end), batch_no=1)
    merge_certs(table, certs.filter(col("updated_at") >= first_load_end), batch_no=2)
    return with_merge_action(table.read(), batch_no=2)


def multi_lot_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sale, aggregating lots with the same parcel, date and price."""
    return build_whole_sales(DEED_RECORDS.read(spark, data_dir))
