"""Query entry points that run the data quality reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from homelake.plans.bronze.sales import catalog_uploads
from homelake.plans.gold.computed import compute_gold
from homelake.plans.gold.store import GoldStore
from homelake.plans.quality import cleaned, inventory, published, raw_certs, raw_sales
from homelake.plans.quality.reconciliation import reconcile_layers
from homelake.plans.silver.queries import clean_certs, clean_sales
from homelake.session import new_scratch_path
from homelake.sources.registers import (
    CERT_PAGES,
    CERT_RECORDS,
    DEED_FILES,
    DEED_LINES,
    DEED_RECORDS,
    LAKE_OBJECTS,
)


def bronze_sales_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and blank fields in the first ten lines of each sales file."""
    uploads = catalog_uploads(DEED_FILES.read(spark, data_dir))
    return raw_sales.probe_first_lines(uploads, DEED_LINES.read(spark, data_dir))


def sales_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, lines with the wrong field count and usable rows for each sales file."""
    return raw_sales.audit_files(
        DEED_FILES.read(spark, data_dir), DEED_LINES.read(spark, data_dir)
    )


def upload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales rows that changed between a year's first and latest upload."""
    return raw_sales.diff_uploads(
        catalog_uploads(DEED_FILES.read(spark, data_dir)),
        DEED_LINES.read(spark, data_dir),
    )


def bronze_cert_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count absent and null-like values per certificate page and field."""
    return raw_certs.profile_page_fields(CERT_PAGES.read(spark, data_dir))


def cert_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field in the certificate pages, with its null-like count and first occurrence."""
    return raw_certs.discover_fields(CERT_PAGES.read(spark, data_dir))


def cert_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's parse status, record count and missing fields, and whether it duplicates an earlier page."""
    return raw_certs.audit_pages(CERT_PAGES.read(spark, data_dir))


def class_field_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count energy classes by source field alias."""
    return raw_certs.count_classes_by_field_alias(CERT_PAGES.read(spark, data_dir))


def silver_sales_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts and value ranges for the cleaned sales."""
    return cleaned.profile_sales(clean_sales(spark, data_dir))


def silver_certs_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts and heated-area statistics for the cleaned certificates."""
    return cleaned.profile_certs(clean_certs(spark, data_dir))


def cert_geography_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of energy class values per department and overall."""
    return cleaned.compute_class_distribution(clean_certs(spark, data_dir))


def leaky_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of homes rated F or G per department prefix of the town code, and overall."""
    return cleaned.compute_leaky_share(clean_certs(spark, data_dir))


def cert_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, corrections, invalid classes and invalid or mismatched town codes per department."""
    return cleaned.check_cert_consistency(clean_certs(spark, data_dir))


def commune_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales that match a certificate by town, and the pairs that the join would produce."""
    return cleaned.join_coverage(
        clean_sales(spark, data_dir), clean_certs(spark, data_dir)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw sale and certificate counts across layers, per department."""
    return reconcile_layers(
        DEED_RECORDS.read(spark, data_dir), CERT_RECORDS.read(spark, data_dir)
    )


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range, mean and total of the gold measures."""
    return published.profile_measures(compute_gold(spark, data_dir))


def gold_structure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the columns, types, partitioning and distinct values of the stored gold table."""
    table = GoldStore(spark, new_scratch_path(spark, "gold")).partitioned
    table.overwrite(compute_gold(spark, data_dir))
    return published.describe_structure(table)


def gold_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each department's missing quarters in gold, using the cleaned sales, which have the same keys."""
    return published.find_coverage_gaps(clean_sales(spark, data_dir))


def gold_scope_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gold's departments with the study scope, using the cleaned sales, which have the same departments."""
    return published.check_scope(clean_sales(spark, data_dir))


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the object count and total bytes per bucket, folder and subfolder."""
    return inventory.compute_folder_sizes(LAKE_OBJECTS.read(spark, data_dir))


def lake_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each expected bronze, silver and gold folder exists."""
    return inventory.check_layout(
        LAKE_OBJECTS.read(spark, data_dir), inventory.build_expected_prefixes()
    )


def discover_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the departments that have silver certificate files."""
    return inventory.discover_departments(LAKE_OBJECTS.read(spark, data_dir))


def lake_rerun_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders where reruns left data files from multiple days."""
    return inventory.find_stale_files(LAKE_OBJECTS.read(spark, data_dir))
