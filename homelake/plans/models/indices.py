"""Quarterly price indices that control for changes in the mix of homes sold.

Spark aggregates the sales into a quarter-by-quarter linear system; only that system is collected and solved
on the driver.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, inline, log

from homelake.domain import BASE_QUARTER
from homelake.operators.frames import create_local_df
from homelake.operators.least_squares import solve_levels
from homelake.plans.silver.lots import build_resale_pairs
from homelake.session import materialize


def _solve_price_index(
    spark: SparkSession,
    quarters: Sequence[str],
    counts: tuple[str, Sequence[int]],
    weights: np.ndarray,
    rhs: np.ndarray,
    base_quarter: str,
) -> DataFrame:
    log_levels = np.full(len(quarters), np.nan)
    if base_quarter in quarters:
        log_levels = solve_levels(weights, rhs, quarters.index(base_quarter))
    price_index = [
        None if np.isnan(level) else float(100 * np.exp(level)) for level in log_levels
    ]
    count_name, count_values = counts
    schema = f"quarter string, {count_name} bigint, price_index double"
    return create_local_df(
        spark, zip(quarters, map(int, count_values), price_index), schema
    )


def fit_constant_mix_index(
    sales: DataFrame, base_quarter: str = BASE_QUARTER
) -> DataFrame:
    """Fit a price index (``base_quarter`` = 100) by regressing log price on town and quarter fixed effects.

    The town effects are eliminated algebraically, so the solution is exact and takes no iterations. The index
    is null for quarters that are not connected to the base quarter by a chain of shared towns.
    """
    town_quarters = materialize(
        sales.filter("commune IS NOT NULL AND price_m2 > 0")
        .groupBy("commune", "quarter")
        .agg(count("*").alias("n"), F.sum(log("price_m2")).alias("log_sum"))
    )
    quarters = sorted(
        row.quarter for row in town_quarters.select("quarter").distinct().collect()
    )
    town_stats = town_quarters.groupBy("commune").agg(
        expr("collect_list(struct(quarter, n, log_sum)) AS cells"),
        expr("map_from_entries(collect_list(struct(quarter, n))) AS n_in"),
        expr("sum(n) AS town_n"),
        expr("sum(log_sum) / sum(n) AS town_mean"),
    )
    weights = (
        expr(f"sum(n / town_n * zeroifnull(n_in['{quarter}']))") for quarter in quarters
    )
    rows = sorted(
        town_stats.select(inline("cells"), "n_in", "town_n", "town_mean")
        .groupBy("quarter")
        .agg(
            F.sum("n").alias("n"),
            array(*weights).alias("links"),
            expr("sum(log_sum - n * town_mean) AS pull"),
        )
        .collect()
    )
    counts = ("n_sales", [row.n for row in rows])
    linear_system = np.array([row.links for row in rows]), np.array(
        [row.pull for row in rows]
    )
    return _solve_price_index(
        sales.sparkSession, quarters, counts, *linear_system, base_quarter
    )


def fit_repeat_sales_index(
    sales: DataFrame, base_quarter: str = BASE_QUARTER
) -> DataFrame:
    """Fit a Bailey-Muth-Nourse index on successive lot-aggregated sales of the same parcel in different quarters."""
    log_growth = "ln(later.price_m2) - ln(earlier.price_m2) AS log_growth"
    quarter_pairs = (
        build_resale_pairs(sales)
        .selectExpr("earlier.quarter AS earlier", "later.quarter AS later", log_growth)
        .groupBy("earlier", "later")
        .agg(count("*").alias("n"), F.sum("log_growth").alias("log_growth"))
        .collect()
    )

    quarters = sorted(
        {quarter for pair in quarter_pairs for quarter in (pair.earlier, pair.later)}
    )
    positions = {quarter: i for i, quarter in enumerate(quarters)}
    weights = np.zeros((len(quarters), len(quarters)))
    rhs = np.zeros(len(quarters))
    for pair in quarter_pairs:
        earlier = positions[pair.earlier]
        later = positions[pair.later]
        weights[earlier, later] = weights[later, earlier] = pair.n
        rhs[later] += pair.log_growth
        rhs[earlier] -= pair.log_growth
    return _solve_price_index(
        sales.sparkSession,
        quarters,
        ("n_pairs", weights.sum(axis=1)),
        weights,
        rhs,
        base_quarter,
    )
