"""Compute gold directly from the source registers, for queries that do not need a published table."""

from pyspark.sql import DataFrame, SparkSession

from homelake.plans.gold.indicators import market_indicators, compute_price_indicators
from homelake.plans.silver.queries import clean_certs, clean_sales


def compute_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold rows from the registers in ``data_dir``."""
    return market_indicators(clean_sales(spark, data_dir), clean_certs(spark, data_dir))


def compute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same rows as ``compute_gold``, without the certificate columns."""
    return compute_price_indicators(clean_sales(spark, data_dir))
