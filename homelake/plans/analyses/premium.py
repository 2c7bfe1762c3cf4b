"""Projected prices of class A and B homes under assumed premiums over the local median price."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from homelake.domain import BASE_CLASS, class_column
from homelake.functions.numbers import round_half_even, sum_or_zero
from homelake.operators.frames import unpivot_row
from homelake.plans.analyses.measures import PRICE

# Assumed premiums, in percent. The hedonic models estimate the actual premiums.
ASSUMED_PREMIUMS = {"A": 15.0, "B": 10.0}


def _premium_multiplier(premium_pct: float) -> float:
    return (100 + premium_pct) / 100


def _comparable_cells(gold: DataFrame, premiums: Mapping[str, float]) -> DataFrame:
    """Filter to gold rows that have homes in every premium class and in the base class."""
    return gold.filter(
        " AND ".join(
            f"{class_column(energy_class)} > 0"
            for energy_class in (*premiums, BASE_CLASS)
        )
    )


def premium_by_period(
    gold: DataFrame, premiums: Mapping[str, float] = ASSUMED_PREMIUMS
) -> DataFrame:
    """Compute the home count and the price with and without the premium per department, quarter and class."""
    price = col(PRICE)
    exprs_by_class = {
        energy_class: {
            "reference_price": price,
            "price_with_premium": price * _premium_multiplier(premium),
            "premium_pct": when(price != 0, float(premium)),
            "n_homes": col(class_column(energy_class)),
        }
        for energy_class, premium in premiums.items()
    }
    return _comparable_cells(gold, premiums).select(
        "dept", "quarter", unpivot_row("energy_class", exprs_by_class)
    )


def premium_by_dept(
    gold: DataFrame, premiums: Mapping[str, float] = ASSUMED_PREMIUMS
) -> DataFrame:
    """Aggregate ``premium_by_period`` across quarters, per department and class."""
    return (
        premium_by_period(gold, premiums)
        .groupBy("dept", "energy_class")
        .agg(
            round_half_even(avg("premium_pct"), 2).alias("mean_premium_pct"),
            F.sum("n_homes").alias("n_homes"),
            count("*").alias("n_quarters"),
        )
    )


def premium_totals(
    gold: DataFrame, premiums: Mapping[str, float] = ASSUMED_PREMIUMS
) -> DataFrame:
    """Return one row with the home count and projected mean price of each class."""
    count_exprs = [
        sum_or_zero(class_column(energy_class)).alias(f"total_{energy_class.lower()}")
        for energy_class in (*premiums, BASE_CLASS)
    ]
    price_exprs = [
        round_half_even(avg(PRICE) * _premium_multiplier(premium), 2).alias(
            f"mean_price_{energy_class.lower()}"
        )
        for energy_class, premium in {BASE_CLASS: 0.0, **premiums}.items()
    ]
    return _comparable_cells(gold, premiums).agg(
        count("*").alias("n_cells"), *count_exprs, *price_exprs
    )
