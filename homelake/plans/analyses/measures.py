"""Aggregate expressions over the gold table, shared by several analyses.

The price of a gold row is its median price per square metre. Rows are weighted equally, regardless of sales count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, when

from homelake.functions.numbers import (
    correlation,
    round_half_even,
    percent,
    sum_or_zero,
)
from homelake.operators.frames import scalar_aggregate

PRICE = "median_price_m2"


def mean_price() -> Column:
    return round_half_even(avg(PRICE), 2).alias("mean_price")


def std_price() -> Column:
    return round_half_even(stddev_samp(PRICE), 2).alias("std_price")


def price_range() -> list[Column]:
    return [F.min(PRICE).alias("min_price"), F.max(PRICE).alias("max_price")]


def column_totals(*col_names: str) -> list[Column]:
    """Sum each column, keeping its name. Rows without certificates contribute 0."""
    return [sum_or_zero(name).alias(name) for name in col_names]


def null_if_single_row(measure: Column) -> Column:
    """Return ``measure``, or null if the group has only one gold row."""
    return when(count(PRICE) > 1, measure)


def price_cert_correlation() -> Column:
    """Return the correlation between price and certificate count."""
    return correlation(col(PRICE), col("n_certs"))


def sales_share(gold: DataFrame) -> Column:
    """Return a group's aggregated ``n_sales`` as a percentage of all sales in ``gold``."""
    return percent("n_sales", scalar_aggregate(gold, F.sum("n_sales")), 2).alias(
        "sales_share_pct"
    )
