"""Queries that link sales to certificates, run against a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from homelake.plans.linking import matching
from homelake.plans.linking.learned import link_sales
from homelake.plans.silver.lots import clean_parcel_lots
from homelake.plans.silver.queries import clean_certs, clean_sales
from homelake.sources.registers import DEED_RECORDS


def sale_cert_match(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Match each sold home to the latest prior certificate with the same town, type and floor area."""
    matches = matching.match_certificates(
        clean_sales(spark, data_dir), clean_certs(spark, data_dir)
    )
    sale_columns = [
        "row_id",
        "dept",
        "quarter",
        "property_type",
        "floor_area",
        "price_m2",
        *keep,
    ]
    return matches.select(*sale_columns, "record_id", "issued_on", "energy_class")


def class_gap_by_type_and_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price gap between energy classes by the actual type and size of the matched homes."""
    return matching.compute_class_price_gaps(sale_cert_match(spark, data_dir))


def sale_leaky_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its town's energy profile over the preceding year."""
    enriched = matching.with_town_energy_profile(
        clean_sales(spark, data_dir), clean_certs(spark, data_dir)
    )
    return enriched.select("row_id", "n_certs", "n_efficient", "n_leaky", "leaky_share")


def sale_cert_learned_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold home with its most probable certificate and the estimated match probability."""
    return link_sales(
        clean_parcel_lots(DEED_RECORDS.read(spark, data_dir)),
        clean_certs(spark, data_dir),
    )
