"""Entry points that run the analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from homelake.plans.analyses import (
    anticipation,
    bands,
    discount,
    evolution,
    premium,
    ratings,
    sketches,
    spatial,
    towns,
)
from homelake.plans.analyses.suite import run_analyses
from homelake.plans.gold.computed import compute_gold, compute_prices
from homelake.plans.silver.queries import clean_certs, clean_sales
from homelake.session import new_scratch_path


def business_analyses_run(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Build the gold table, write the results of all nine analyses, and return the status of each."""
    sales = clean_sales(spark, data_dir)
    certs = clean_certs(spark, data_dir)
    return run_analyses(
        sales,
        certs,
        compute_gold(spark, data_dir),
        gold_dir or new_scratch_path(spark, "gold"),
    )


def discount_vs_d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price discount of classes F and G relative to D, over each commune's sale-certificate pairs."""
    return discount.discount_vs_d(
        clean_sales(spark, data_dir), clean_certs(spark, data_dir)
    )


def discount_standard_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute jackknife standard errors for the F and G discounts, leaving out one commune at a time."""
    return discount.discount_standard_error(
        clean_sales(spark, data_dir), clean_certs(spark, data_dir)
    )


def discount_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the F and G discounts by resampling communes."""
    return discount.discount_confidence_interval(
        clean_sales(spark, data_dir), clean_certs(spark, data_dir)
    )


def class_gap_by_dept_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's mean price relative to D, per department and quarter."""
    return discount.class_gap_by_dept_quarter(
        clean_sales(spark, data_dir), clean_certs(spark, data_dir)
    )


def premium_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prices under the assumed A and B premiums, per department and quarter."""
    return premium.premium_by_period(compute_gold(spark, data_dir))


def premium_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assumed premiums and the number of homes they apply to, per department."""
    return premium.premium_by_dept(compute_gold(spark, data_dir))


def premium_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall home counts and mean prices with and without the assumed premiums."""
    return premium.premium_totals(compute_gold(spark, data_dir))


def period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price, its standard deviation and the certificate count per quarter."""
    return evolution.period_profile(compute_gold(spark, data_dir))


def class_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count certificates per quarter and energy class."""
    return evolution.class_by_period(compute_gold(spark, data_dir))


def price_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's growth in median price between successive quarters with sales."""
    return evolution.price_growth(compute_prices(spark, data_dir))


def growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of quarterly price growth across all departments."""
    return evolution.growth_summary(compute_prices(spark, data_dir))


def dept_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prices, volatility, volumes and class totals per department."""
    return spatial.dept_profile(compute_gold(spark, data_dir))


def dept_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most expensive, cheapest and most volatile departments."""
    return spatial.dept_extremes(compute_prices(spark, data_dir))


def size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify departments as small-home or large-home markets, using price level as a proxy."""
    return bands.dept_bands(compute_gold(spark, data_dir), bands.SIZE)


def size_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report energy performance for small-home and large-home markets."""
    return bands.band_report(compute_gold(spark, data_dir), bands.SIZE)


def type_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify departments as flat, house or mixed markets, using price level as a proxy."""
    return bands.dept_bands(compute_gold(spark, data_dir), bands.PROPERTY_TYPE)


def type_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report energy performance and price volatility for flat, house and mixed markets."""
    return bands.band_report(compute_gold(spark, data_dir), bands.PROPERTY_TYPE)


def density_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify departments from very urban to rural, using price level as a proxy."""
    return bands.dept_bands(compute_gold(spark, data_dir), bands.DENSITY)


def density_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report energy performance, prices and share of sales for the four density bands."""
    return bands.band_report(compute_gold(spark, data_dir), bands.DENSITY)


def price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify departments into four price segments by their deviation from the overall mean."""
    return bands.dept_bands(compute_gold(spark, data_dir), bands.PRICE_SEGMENT)


def price_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report energy performance, volatility and sales for the four price segments."""
    return bands.band_report(compute_gold(spark, data_dir), bands.PRICE_SEGMENT)


def anticipation_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of efficient and inefficient homes and the price-certificate correlation per quarter."""
    return anticipation.anticipation_by_period(compute_gold(spark, data_dir))


def dept_trend_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and certificate volume trends and a stability score per department."""
    return anticipation.dept_trend_stability(compute_gold(spark, data_dir))


def anticipation_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in correlation, class shares and prices from the first quarter to the last."""
    return anticipation.anticipation_shift(compute_gold(spark, data_dir))


def top_leaky_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten communes per department by share of F and G homes."""
    return towns.top_leaky_communes(
        clean_sales(spark, data_dir), clean_certs(spark, data_dir)
    )


def energy_ghg_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate energy class against greenhouse-gas class, per department."""
    return ratings.energy_ghg_crosstab(clean_certs(spark, data_dir))


def class_mix_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the energy class distribution per department and building era."""
    return ratings.class_mix_by_era(
        clean_certs(spark, data_dir, keep=["annee_construction"])
    )


def class_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count class transitions among corrected certificates, flagging those into or out of F and G."""
    return ratings.class_corrections(clean_certs(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per year, by department and overall."""
    return sketches.price_quantiles(clean_sales(spark, data_dir))


def approx_distinct_certs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct certificate and commune counts, by department and overall."""
    return sketches.distinct_certs(clean_certs(spark, data_dir))


def approx_busy_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the communes that account for a large share of all sales (heavy hitters)."""
    return sketches.busy_communes(clean_sales(spark, data_dir))
