"""Quarterly trends in prices and certificate counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, stddev_samp

from homelake.domain import CLASS_COLUMNS, ENERGY_CLASSES, class_column
from homelake.functions.numbers import round_half_even, percent
from homelake.operators.frames import unpivot_row
from homelake.plans.analyses.measures import PRICE, mean_price, std_price, column_totals


def period_profile(gold: DataFrame) -> DataFrame:
    """Compute the mean price, its standard deviation across departments, and the certificate count per quarter."""
    return gold.groupBy("year", "quarter").agg(
        mean_price(),
        std_price(),
        count("*").alias("n_depts"),
        *column_totals("n_certs")
    )


def class_by_period(gold: DataFrame) -> DataFrame:
    """Count certificates per quarter and energy class."""
    exprs_by_class = {
        energy_class: {"n_certs": col(class_column(energy_class))}
        for energy_class in ENERGY_CLASSES
    }
    quarterly_totals = gold.groupBy("year", "quarter").agg(
        *column_totals(*CLASS_COLUMNS)
    )
    return quarterly_totals.select(
        "year", "quarter", unpivot_row("energy_class", exprs_by_class)
    )


def price_growth(gold: DataFrame) -> DataFrame:
    """Compute each department's price growth since its previous quarter with sales, which may not be adjacent."""
    previous_price = lag(PRICE).over(Window.partitionBy("dept").orderBy("quarter"))
    growth = percent(col(PRICE) - col("previous_price"), "previous_price", 2)
    return gold.select(
        "dept", "quarter", PRICE, previous_price.alias("previous_price")
    ).withColumn("growth_pct", growth)


def growth_summary(gold: DataFrame) -> DataFrame:
    """Return one row with the mean and standard deviation of quarterly growth, and the period covered."""
    return price_growth(gold).agg(
        round_half_even(avg("growth_pct"), 2).alias("mean_growth_pct"),
        round_half_even(stddev_samp("growth_pct"), 2).alias("std_growth_pct"),
        count("*").alias("n_cells"),
        F.min("quarter").alias("first_quarter"),
        F.max("quarter").alias("last_quarter"),
    )
