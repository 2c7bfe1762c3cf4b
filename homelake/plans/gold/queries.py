"""Entry points for the gold jobs, run on a directory of input tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from homelake.plans.gold import dashboard, indicators, variants
from homelake.plans.gold.computed import compute_gold
from homelake.plans.gold.store import GoldStore, export_csv
from homelake.plans.silver.national import read_arrivals, get_national_tables
from homelake.plans.silver.queries import clean_certs, clean_sales, multi_lot_sales
from homelake.session import run_concurrently, new_scratch_path

LAST_REFRESH = datetime(2021, 10, 1, tzinfo=timezone.utc)


def gold_market_indicators(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Publish sale counts, prices and class mix per department and quarter to gold, and return the stored rows."""
    store = GoldStore(spark, gold_dir or new_scratch_path(spark, "gold"))
    return store.publish(clean_sales(spark, data_dir), clean_certs(spark, data_dir))


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    last_refresh: datetime = LAST_REFRESH,
) -> DataFrame:
    """Build silver and gold as of ``last_refresh``, apply newer rows, and return each cell with the action taken."""
    root = lake_dir or new_scratch_path(spark, "lake")
    store, (sales_table, certs_table) = GoldStore(
        spark, f"{root}/gold"
    ), get_national_tables(spark, f"{root}/silver")
    initial_sales, initial_certs = read_arrivals(
        spark, data_dir, lambda arrived: arrived < last_refresh
    )
    silver_writes = [
        lambda: sales_table.overwrite(initial_sales),
        lambda: certs_table.overwrite(initial_certs),
    ]
    run_concurrently(
        spark, [*silver_writes, lambda: store.publish(initial_sales, initial_certs)]
    )
    return store.refresh(
        *read_arrivals(spark, data_dir, lambda arrived: arrived >= last_refresh),
        f"{root}/silver",
    )


def gold_csv_export(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Export gold as CSV and return the dashboard columns read back from the export."""
    return dashboard.select_dashboard_columns(
        export_csv(
            compute_gold(spark, data_dir), gold_dir or new_scratch_path(spark, "gold")
        )
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs, per department and overall."""
    return dashboard.compute_kpis(compute_gold(spark, data_dir))


def dashboard_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average share of each energy class across the gold cells."""
    return dashboard.average_class_mix(compute_gold(spark, data_dir))


def commune_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market indicators per commune and quarter."""
    return indicators.market_indicators(
        clean_sales(spark, data_dir), clean_certs(spark, data_dir), "commune"
    )


def indicator_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact prices and energy-inefficient shares at every level up to the national, full-period total."""
    return indicators.compute_indicator_rollup(
        clean_sales(spark, data_dir), clean_certs(spark, data_dir)
    )


def trimmed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prices per department and quarter after trimming the lowest and highest 1%."""
    return indicators.compute_trimmed_indicators(clean_sales(spark, data_dir))


def whole_sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale-level median prices and how much gold's lot-level medians overstate them."""
    return variants.compute_lot_price_bias(
        multi_lot_sales(spark, data_dir), clean_sales(spark, data_dir)
    )


def gold_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving sales changed each cell's count and median after its first release."""
    return variants.compute_revisions(clean_sales(spark, data_dir, keep=["loaded_at"]))
