"""Indicators that the market anticipates stricter regulation of energy-inefficient homes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from homelake.domain import EFFICIENT_CLASSES, INEFFICIENT_CLASSES, class_column
from homelake.functions.numbers import (
    sum_columns,
    correlation,
    round_half_even,
    percent,
)
from homelake.plans.analyses.measures import (
    PRICE,
    mean_price,
    price_cert_correlation,
    std_price,
    column_totals,
)


def anticipation_by_period(gold: DataFrame) -> DataFrame:
    """Compute the shares of efficient and inefficient homes and the price-certificate correlation per quarter."""

    def class_share_pct(classes: tuple[str, ...]) -> Column:
        return zeroifnull(
            percent(F.sum(sum_columns(map(class_column, classes))), F.sum("n_certs"), 2)
        )

    return gold.groupBy("year", "quarter").agg(
        count("*").alias("n_depts"),
        mean_price(),
        price_cert_correlation().alias("price_cert_corr"),
        class_share_pct(EFFICIENT_CLASSES).alias("efficient_pct"),
        class_share_pct(INEFFICIENT_CLASSES).alias("leaky_pct"),
    )


def dept_trend_stability(gold: DataFrame) -> DataFrame:
    """Compute trends and a stability score for each department with at least two quarters.

    A trend is the correlation of a measure with the quarter's row number within the department. Stability is 100
    for a constant price and falls to 0 as the price's standard deviation reaches its mean.
    """
    quarter_index = row_number().over(Window.partitionBy("dept").orderBy("quarter"))
    capped_cv_pct = least(percent("std_price", "mean_price"), lit(100.0))
    return (
        gold.withColumn("position", quarter_index)
        .groupBy("dept")
        .agg(
            count("*").alias("n_quarters"),
            *column_totals("n_sales"),
            correlation(col(PRICE), col("position")).alias("price_trend"),
            correlation(col("n_certs"), col("position")).alias("cert_trend"),
            mean_price(),
            std_price(),
        )
        .filter("n_quarters > 1")
        .withColumn(
            "stability",
            when(col("mean_price") != 0, round_half_even(100.0 - capped_cv_pct, 2)),
        )
    )


def anticipation_shift(gold: DataFrame) -> DataFrame:
    """Return one row of changes from the first to the last quarter, or no rows given fewer than two quarters."""

    def compute_change(measure: str, decimals: int) -> Column:
        return round_half_even(
            col(f"last.{measure}") - col(f"first.{measure}"), decimals
        )

    first_and_last = anticipation_by_period(gold).agg(
        min_by(struct("*"), "quarter").alias("first"),
        max_by(struct("*"), "quarter").alias("last"),
    )
    return first_and_last.filter("first.quarter < last.quarter").select(
        col("first.quarter").alias("first_quarter"),
        col("last.quarter").alias("last_quarter"),
        compute_change("price_cert_corr", 3).alias("corr_change"),
        compute_change("efficient_pct", 2).alias("efficient_change"),
        compute_change("leaky_pct", 2).alias("leaky_change"),
        compute_change("mean_price", 2).alias("price_change"),
    )
