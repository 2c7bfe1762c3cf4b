"""Market indicators: sales volume, price per square meter and energy class distribution."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    when,
    zeroifnull,
)

from homelake.domain import ALL, CLASS_COLUMNS, ENERGY_CLASSES, class_column
from homelake.functions.dates import year_label
from homelake.functions.numbers import round_half_even, percent, sum_or_zero
from homelake.functions.ratings import is_inefficient, is_rated
from homelake.operators.frames import require_columns
from homelake.operators.joins import join_lookup
from homelake.operators.order_statistics import exact_median, order_statistics
from homelake.session import cached, materialize, run_concurrently

CELL_KEYS = ("dept", "quarter")
PRICE_COLUMNS = ("n_sales", "median_price_m2", "mean_price_m2")
CLASS_MIX_COLUMNS = (
    "n_certs",
    *CLASS_COLUMNS,
    *(f"{name}_pct" for name in CLASS_COLUMNS),
)
CLASS_MIX_SCHEMA = ", ".join(
    f"{name} {'double' if name.endswith('_pct') else 'bigint'}"
    for name in CLASS_MIX_COLUMNS
)
GOLD_SCHEMA = f"""dept string, year string, quarter string, n_sales bigint, median_price_m2 double,
    mean_price_m2 double, {CLASS_MIX_SCHEMA}"""


def _format_price_columns(medians: DataFrame) -> DataFrame:
    """Round the prices from ``exact_median`` to whole euros and rename its output to ``PRICE_COLUMNS``."""
    rounded = medians.withColumns(
        {name: round_half_even(col(name)) for name in ("median", "mean")}
    )
    return rounded.withColumnsRenamed(dict(zip(("n", "median", "mean"), PRICE_COLUMNS)))


def compute_price_indicators(sales: DataFrame, area: str = "dept") -> DataFrame:
    """Compute the sale count and the exact median and mean price per square meter, by ``area`` and quarter."""
    require_columns(sales, [area, "quarter", "price_m2"], "sales")
    prices = _format_price_columns(exact_median(sales, [area, "quarter"], "price_m2"))
    return prices.select(
        area, year_label("quarter").alias("year"), "quarter", *PRICE_COLUMNS
    )


def compute_class_mix(certs: DataFrame, keys: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Compute each energy class's count and percentage of rated certificates per group. Supports streaming input."""
    require_columns(certs, [*keys, "energy_class"], "certificates")
    counts = [
        expr(f"count_if(energy_class = '{letter}') AS {class_column(letter)}")
        for letter in ENERGY_CLASSES
    ]
    return (
        certs.filter(is_rated())
        .groupBy(*keys)
        .agg(count("*").alias("n_certs"), *counts)
        .withColumns(
            {f"{name}_pct": percent(name, "n_certs", 1) for name in CLASS_COLUMNS}
        )
    )


def market_indicators(
    sales: DataFrame, certs: DataFrame, area: str = "dept"
) -> DataFrame:
    """Compute prices and class mix for each ``area`` and quarter with sales.

    The class mix is null for groups without rated certificates. The result is materialized eagerly so that
    downstream analyses can reuse it without recomputation.
    """
    keys = [area, "quarter"]
    require_columns(certs, [*keys, "energy_class"], "certificates")
    prices, class_mix = run_concurrently(
        sales.sparkSession,
        [
            lambda: compute_price_indicators(sales, area),
            lambda: materialize(compute_class_mix(certs, keys)),
        ],
    )
    return materialize(
        prices.join(class_mix, keys, "left").select(*prices.columns, *CLASS_MIX_COLUMNS)
    )


def compute_indicator_rollup(sales: DataFrame, certs: DataFrame) -> DataFrame:
    """Roll up prices and the energy-inefficient share by department and nationally, per quarter, year and overall.

    Each median is computed from the group's own sales, not from the medians of its subgroups.
    """
    # A cleaned department code is never empty, so the empty string is a safe sentinel for the national level.
    areas = ("dept", "''")
    periods = ("quarter", "left(quarter, 4)", f"'{ALL}'")
    prices = _format_price_columns(
        exact_median(sales, CELL_KEYS, "price_m2", levels=list(product(areas, periods)))
    )
    ratings = (
        certs.filter(is_rated())
        .groupBy(*CELL_KEYS)
        .agg(count("*").alias("n"), count_if(is_inefficient()).alias("leaky"))
        .withColumn("dept", explode(array(*map(expr, areas))))
        .withColumn("quarter", explode(array(*map(expr, periods))))
        .groupBy(*CELL_KEYS)
        .agg(F.sum("n").alias("n"), F.sum("leaky").alias("leaky"))
    )
    return prices.join(ratings, list(CELL_KEYS), "left").select(
        expr("if(dept = '', 'national', 'dept') AS area_level"),
        expr(f"if(dept = '', '{ALL}', dept) AS dept"),
        col("quarter").alias("period"),
        *PRICE_COLUMNS,
        zeroifnull("n").alias("n_certs"),
        percent("leaky", "n", 2).alias("leaky_pct"),
    )


def compute_trimmed_indicators(sales: DataFrame, trim_pct: int = 1) -> DataFrame:
    """Compute prices per department and quarter, trimming outliers such as nominal prices and bulk sales.

    The lowest and highest ``trim_pct`` percent are dropped per department and year; prices equal to a bound are kept.
    """
    if not 0 <= trim_pct < 50:
        raise ValueError("trim_pct must be at least 0 and below 50")
    n_trim = f"n * {trim_pct} div 100"
    with cached(sales.select(*CELL_KEYS, "year", "price_m2")) as prices:
        bounds = order_statistics(
            prices,
            ["dept", "year"],
            "price_m2",
            {"bottom": f"{n_trim} + 1", "top": f"n - {n_trim}"},
        )
        with_bounds = join_lookup(prices, bounds, ["dept", "year"])
        flagged = with_bounds.withColumn(
            "is_kept", expr("price_m2 BETWEEN bottom AND top")
        )
        stats = exact_median(flagged, [*CELL_KEYS, "is_kept"], "price_m2")
    in_bounds = col("is_kept")
    return stats.groupBy(*CELL_KEYS).agg(
        sum_or_zero(when(in_bounds, col("n"))).alias("n_kept"),
        sum_or_zero(when(~in_bounds, col("n"))).alias("n_trimmed"),
        F.max(when(in_bounds, col("median"))).alias("median_price_m2"),
        F.max(when(in_bounds, col("mean"))).alias("mean_price_m2"),
    )
