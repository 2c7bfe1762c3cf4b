"""Measure the sensitivity of published prices to lot-level counting and late-arriving sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, date_add, last_day, trunc

from homelake.functions.dates import utc_date
from homelake.functions.numbers import percent
from homelake.plans.gold.indicators import CELL_KEYS, compute_price_indicators
from homelake.session import run_concurrently

RELEASE_AFTER_DAYS = 45


def _join_variant_stats(sales: DataFrame, variant: DataFrame, suffix: str) -> DataFrame:
    """Left-join the per-cell count and median price of ``sales`` with those of ``variant``, suffixed by ``suffix``."""
    measures = ["n_sales", "median_price_m2"]
    baseline, variant_stats = run_concurrently(
        sales.sparkSession,
        [
            lambda: compute_price_indicators(sales),
            lambda: compute_price_indicators(variant),
        ],
    )
    renamed = variant_stats.select(
        *CELL_KEYS, *(col(name).alias(f"{name}_{suffix}") for name in measures)
    )
    return (
        baseline.select(*CELL_KEYS, *measures)
        .join(renamed, list(CELL_KEYS), "left")
        .fillna({f"n_sales_{suffix}": 0})
    )


def _pct_change(old: str, new: str) -> Column:
    return percent(col(new) - col(old), old, 2)


def compute_lot_price_bias(aggregated_sales: DataFrame, lots: DataFrame) -> DataFrame:
    """Compute each cell's sale-level median price and the percentage by which the lot-level median overstates it."""
    overstated_pct = _pct_change("median_price_m2", "median_price_m2_by_lot")
    return _join_variant_stats(aggregated_sales, lots, "by_lot").withColumn(
        "overstated_pct", overstated_pct
    )


def compute_revisions(
    sales: DataFrame, release_after_days: int = RELEASE_AFTER_DAYS
) -> DataFrame:
    """Compare each cell's current metrics with a first release made ``release_after_days`` after the quarter's end.

    Sales arrive in the register late, some by over a year. The size of the revisions indicates how long it takes for
    a quarter's metrics to become reliable. ``sales`` must include ``loaded_at``.
    """
    quarter_end = last_day(add_months(trunc("sale_date", "quarter"), 2))
    known_at_release = sales.filter(
        utc_date("loaded_at") <= date_add(quarter_end, release_after_days)
    )
    return _join_variant_stats(sales, known_at_release, "at_release").withColumns(
        {
            "coverage_pct": percent("n_sales_at_release", "n_sales", 2),
            "revision_pct": _pct_change(
                "median_price_m2_at_release", "median_price_m2"
            ),
        }
    )
