"""Compare prices and volumes across departments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, min_by, struct, when

from homelake.domain import CLASS_COLUMNS
from homelake.functions.numbers import percent
from homelake.plans.analyses.measures import (
    null_if_single_row,
    mean_price,
    price_cert_correlation,
    price_range,
    sales_share,
    std_price,
    column_totals,
)


def _coefficient_of_variation() -> Column:
    """Compute the coefficient of variation from the rounded values so it can be reproduced from the output."""
    return percent("std_price", "mean_price", 2)


def dept_profile(gold: DataFrame) -> DataFrame:
    """Compute price statistics, volumes, share of all sales and price-certificate correlation per department."""
    count_cols = ("n_sales", "n_certs", *CLASS_COLUMNS)
    correlation = null_if_single_row(price_cert_correlation()).alias("price_cert_corr")
    dept_stats = gold.groupBy("dept").agg(
        mean_price(),
        std_price(),
        *price_range(),
        *column_totals(*count_cols),
        correlation,
    )
    return dept_stats.select(
        "dept",
        "mean_price",
        "std_price",
        "min_price",
        "max_price",
        _coefficient_of_variation().alias("cv_pct"),
        *count_cols,
        sales_share(gold),
        "price_cert_corr",
    )


def dept_extremes(gold: DataFrame) -> DataFrame:
    """Return one row with the most expensive, cheapest and most volatile departments, breaking ties by lowest code."""

    def argmin_dept(score: Column) -> Column:
        return min_by("dept", when(score.isNotNull(), struct(score, "dept")))

    dept_stats = gold.groupBy("dept").agg(mean_price(), std_price())
    return dept_stats.agg(
        argmin_dept(-col("mean_price")).alias("dearest_dept"),
        argmin_dept(col("mean_price")).alias("cheapest_dept"),
        argmin_dept(-_coefficient_of_variation()).alias("most_volatile_dept"),
        count("*").alias("n_depts"),
    )
