"""Data quality reports for the cleaned sales and certificates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    substring,
    when,
    zeroifnull,
)

from homelake.functions.numbers import count_pairs, percent, sum_or_zero
from homelake.functions.ratings import is_inefficient, is_rated
from homelake.operators.frames import cast_counts_to_bigint, with_rollup_rows
from homelake.operators.profiling import profile_columns
from homelake.session import materialize

_PARTITION_COLUMNS = ("dept", "year", "quarter")
_SALE_MEASURES = ("sale_value", "floor_area", "price_m2")
_SALE_COLUMNS = (
    "sale_date",
    *_SALE_MEASURES,
    "commune",
    "property_type",
    *_PARTITION_COLUMNS,
)
_CERT_STRING_COLUMNS = ("commune", "energy_class", "ghg_class", "building_type")
_CERT_COLUMNS = (
    "cert_id",
    "issued_on",
    *_CERT_STRING_COLUMNS,
    "heated_area",
    *_PARTITION_COLUMNS,
)

# A two-character department code (2A or 2B for Corsica) followed by three digits.
_TOWN_CODE_PATTERN = r"^(?:[0-9]{2}|2A|2B)[0-9]{3}\z"


def profile_sales(sales: DataFrame) -> DataFrame:
    """Report remaining nulls per column and the range of price, area and price per square metre."""
    profile = profile_columns(sales, _SALE_COLUMNS, _SALE_MEASURES, "silver sales")
    null_pct = percent("n_null", "n_rows", 1).alias("null_pct")
    return profile.select(
        "column_name", "n_rows", "n_null", null_pct, "min_value", "max_value"
    )


def profile_certs(certs: DataFrame) -> DataFrame:
    """Report remaining nulls per column and the range and mean of heated area, which raw pages do not include."""
    profile = profile_columns(
        certs, _CERT_COLUMNS, ["heated_area"], "silver certificates"
    )
    null_pct = percent("n_null", "n_rows", 2).alias("null_pct")
    return profile.select(
        "column_name",
        "n_rows",
        "n_null",
        null_pct,
        "min_value",
        "max_value",
        "mean_value",
    )


def compute_class_distribution(certs: DataFrame) -> DataFrame:
    """Compute the share of all certificates with each energy class value, valid or not, per department and overall."""
    per_dept = materialize(
        certs.groupBy("dept", "energy_class").agg(count("*").alias("n_certs"))
    )
    counts = with_rollup_rows(
        per_dept, [F.sum("n_certs").alias("n_certs")], by=["energy_class"]
    )
    totals = counts.groupBy("level", "dept").agg(F.sum("n_certs").alias("n_total"))
    with_totals = counts.filter("energy_class IS NOT NULL").join(
        totals, ["level", "dept"]
    )
    return with_totals.withColumn("class_pct", percent("n_certs", "n_total", 2))


def compute_leaky_share(certs: DataFrame) -> DataFrame:
    """Compute the share of homes rated F or G per department prefix of the town code, and overall."""
    per_prefix = (
        certs.filter("commune IS NOT NULL")
        .groupBy(substring("commune", 1, 2).alias("dept_prefix"))
        .agg(count("*").alias("n_certs"), count_if(is_inefficient()).alias("n_leaky"))
    )
    totals = [sum_or_zero(name).alias(name) for name in ("n_certs", "n_leaky")]
    counts = with_rollup_rows(per_prefix, totals, key="dept_prefix")
    return counts.withColumn("leaky_pct", percent("n_leaky", "n_certs", 2))


def check_cert_consistency(certs: DataFrame) -> DataFrame:
    """Report duplicates, corrections, invalid classes and invalid or mismatched town codes per department.

    Rows in excess of ``n_records`` are duplicates; records in excess of ``n_cert_ids`` are corrections or have no ID.
    """
    is_valid_commune = col("commune").rlike(_TOWN_CODE_PATTERN)
    checks = {
        "n_no_id": isnull("cert_id"),
        "n_bad_class": isnull("energy_class") | ~is_rated(),
        "n_bad_commune": isnull("commune") | ~is_valid_commune,
        "n_other_dept": is_valid_commune
        & (substring("commune", 1, 2) != substring("dept", 1, 2)),
    }
    return certs.groupBy("dept").agg(
        count("*").alias("n_rows"),
        count_distinct("record_id").alias("n_records"),
        count_distinct("cert_id").alias("n_cert_ids"),
        *(count_if(condition).alias(name) for name, condition in checks.items()),
    )


def join_coverage(
    sales: DataFrame, certs: DataFrame, exact_counts: bool = False
) -> DataFrame:
    """Count the sales and towns that match a rated certificate by town, and the resulting pairs, per department.

    Pair counts can overflow 64 bits; set ``exact_counts`` to return them as decimals.
    """
    sale_counts = sales.groupBy("dept", "commune").agg(count("*").alias("sold"))
    cert_counts = (
        certs.filter(is_rated()).groupBy("commune").agg(count("*").alias("rated"))
    )
    n_pairs = count_pairs(col("sold"), zeroifnull("rated"))
    coverage = (
        sale_counts.join(cert_counts, "commune", "left")
        .groupBy("dept")
        .agg(
            F.sum("sold").alias("n_sales"),
            sum_or_zero(when(isnull("commune"), col("sold"))).alias("n_no_commune"),
            sum_or_zero(when(isnotnull("rated"), col("sold"))).alias("n_matched"),
            count("commune").alias("n_communes"),
            count("rated").alias("n_communes_matched"),
            F.sum(n_pairs).alias("n_pairs"),
            F.max(n_pairs).alias("max_commune_pairs"),
        )
    )
    return (
        coverage
        if exact_counts
        else cast_counts_to_bigint(coverage, "n_pairs", "max_commune_pairs")
    )
