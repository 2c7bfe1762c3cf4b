"""Data quality reports on the data stored in a lake."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from homelake.operators.frames import column_names, create_local_df
from homelake.plans.bronze.certs import read_landed_pages
from homelake.plans.bronze.sales import read_landed_lines, read_landed_uploads
from homelake.plans.lake.stages import Lake
from homelake.plans.quality import cleaned, inventory, published, raw_certs, raw_sales
from homelake.plans.silver.cleaning import CERT_SCHEMA, SALE_SCHEMA
from homelake.plans.silver.layout import (
    CERTS_FOLDER,
    RAW_COLUMNS,
    SALES_FOLDER,
    detect_dept_partition_keys,
)
from homelake.sources.storage import Folder
from homelake.sources.tables import Table, write_result

log = logging.getLogger(__name__)

_SCHEMAS = {SALES_FOLDER: SALE_SCHEMA, CERTS_FOLDER: CERT_SCHEMA}
# Which of these columns a silver table has depends on the job that wrote it.
_OPTIONAL_COLUMNS = (
    *("file_id", "line_no", "page_key", "record_no"),
    *("row_id", "record_id", "heated_area", "updated_at"),
    "exact_dept",
)


def _build_bronze_reports(lake: Lake) -> dict[str, DataFrame]:
    uploads = read_landed_uploads(lake.spark, lake.bronze, lake.years)
    lines = read_landed_lines(lake.spark, lake.bronze, uploads.collect())
    pages = read_landed_pages(lake.spark, lake.bronze, lake.depts)
    return {
        "sales_probe": raw_sales.probe_first_lines(uploads, lines),
        "sales_file_audit": raw_sales.audit_files(uploads, lines),
        "upload_diff": raw_sales.diff_uploads(uploads, lines),
        "cert_fields": raw_certs.profile_page_fields(pages),
        "cert_field_census": raw_certs.discover_fields(pages),
        "cert_page_audit": raw_certs.audit_pages(pages),
        "class_field_spellings": raw_certs.count_classes_by_field_alias(pages),
    }


def _build_silver_reports(lake: Lake) -> dict[str, DataFrame]:
    """Build the silver reports. The two profiles warn about missing columns; the other reports treat them as null."""
    silver_tables = lake.sales(), lake.certs()
    sales, certs = (
        table.unionByName(
            create_local_df(lake.spark, [], schema), allowMissingColumns=True
        )
        for table, schema in zip(silver_tables, _SCHEMAS.values())
    )
    return {
        "sales_quality": cleaned.profile_sales(silver_tables[0]),
        "certs_quality": cleaned.profile_certs(silver_tables[1]),
        "class_distribution": cleaned.compute_class_distribution(certs),
        "leaky_share": cleaned.compute_leaky_share(certs),
        "join_coverage": cleaned.join_coverage(sales, certs),
    }


def _build_gold_reports(lake: Lake) -> dict[str, DataFrame]:
    gold = lake.store.read()
    return {
        "measure_ranges": published.profile_measures(gold),
        "structure": published.describe_structure(lake.store.partitioned),
        "coverage_gaps": published.find_coverage_gaps(gold),
        "scope": published.check_scope(gold, lake.depts),
    }


def _audit_silver_schema(table: Folder, name: str, dept_key: str) -> DataFrame:
    if dept_key != "dept":
        return inventory.audit_schema(table, RAW_COLUMNS[name])
    audit = inventory.audit_schema(
        table, [*column_names(_SCHEMAS[name]), *_OPTIONAL_COLUMNS]
    )
    return audit.filter(
        f"status <> 'missing' OR column_name NOT IN {_OPTIONAL_COLUMNS}"
    )


def _build_storage_reports(lake: Lake) -> dict[str, DataFrame]:
    objects = lake.objects()
    dept_keys = detect_dept_partition_keys(lake.spark, lake.silver)
    reports = {
        "folder_sizes": inventory.compute_folder_sizes(objects),
        "departments": inventory.discover_departments(objects, dept_keys[CERTS_FOLDER]),
        # Skip this library's partitions: refreshes and streams add files on different days, but never duplicate rows.
        "rerun_leftovers": inventory.find_stale_files(
            objects.filter("NOT contains(object_path, '/dept=')")
        ),
    }
    for name, dept_key in dept_keys.items():
        table = Folder(lake.spark, lake.silver) / name
        reports[f"{name}_files"] = inventory.inspect_files(table)
        reports[f"{name}_columns"] = _audit_silver_schema(table, name, dept_key)
    return reports


REPORT_BUILDERS: dict[str, Callable[[Lake], dict[str, DataFrame]]] = {
    "bronze": _build_bronze_reports,
    "silver": _build_silver_reports,
    "gold": _build_gold_reports,
    "storage": _build_storage_reports,
}


def write_reports(
    lake: Lake, categories: Sequence[str] = tuple(REPORT_BUILDERS)
) -> dict[str, Table]:
    """Write the reports for ``categories`` to ``reports/CATEGORY/NAME`` in the gold directory and return the tables."""
    report_tables = {
        f"{category}/{name}": write_result(
            report, f"{lake.gold}/reports/{category}/{name}"
        )
        for category in categories
        for name, report in REPORT_BUILDERS[category](lake).items()
    }
    log.info("Stored %d reports in %s/reports", len(report_tables), lake.gold)
    return report_tables
