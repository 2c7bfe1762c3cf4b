"""Bucket departments into price bands and compare the bands by energy performance.

The gold table has no data on home size, property type or urban density, so price level is a proxy for each. The four
analyses differ only in their thresholds and reported measures, which are configured by a ``Banding``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from homelake.domain import (
    CLASS_COLUMNS,
    EFFICIENT_CLASSES,
    INEFFICIENT_CLASSES,
    class_column,
)
from homelake.functions.numbers import (
    sum_columns,
    round_half_even,
    percent,
    sum_or_zero,
)
from homelake.operators.frames import create_local_df, scalar_aggregate
from homelake.plans.analyses.measures import (
    PRICE,
    null_if_single_row,
    mean_price,
    price_cert_correlation,
    price_range,
    sales_share,
    std_price,
    column_totals,
)


@dataclass(frozen=True)
class Banding:
    """Configuration for assigning departments to bands.

    A department gets the first band in ``rules`` whose SQL condition is true, defaulting to ``otherwise``. Conditions
    compare its ``mean_price`` with ``market.mean`` and ``market.std``, computed over all gold rows.
    """

    rules: dict[str, str]
    otherwise: str
    dept_measures: tuple[str, ...]
    band_measures: tuple[str, ...] = ()
    efficient_classes: tuple[str, ...] = ("A", "B", "C")

    @property
    def names(self) -> list[str]:
        return [*self.rules, self.otherwise]

    def band(self) -> Column:
        return coalesce(
            *(when(expr(rule), name) for name, rule in self.rules.items()),
            lit(self.otherwise),
        )


SIZE = Banding(
    rules={"small_homes": "mean_price > market.mean"},
    otherwise="large_homes",
    dept_measures=("overall_mean", "n_quarters", "price_cert_corr"),
    efficient_classes=EFFICIENT_CLASSES,
)
PROPERTY_TYPE = Banding(
    rules={
        "flats": "mean_price > market.mean * 1.1",
        "houses": "mean_price < market.mean * 0.9",
    },
    otherwise="mixed",
    dept_measures=("overall_mean", "n_quarters", "n_sales", "n_certs"),
    band_measures=("mean_price", "std_price", "cv_pct"),
)
DENSITY = Banding(
    rules={
        "very_urban": "mean_price > market.mean * 1.2",
        "urban": "mean_price > market.mean * 1.05",
        "suburban": "mean_price > market.mean * 0.9",
    },
    otherwise="rural",
    dept_measures=("overall_mean", "n_quarters", "n_sales", "n_certs"),
    band_measures=("mean_price", "std_price", "sales_share_pct", "price_cert_corr"),
)
PRICE_SEGMENT = Banding(
    rules={
        "luxury": "mean_price > market.mean + market.std",
        "upper": "mean_price > market.mean",
        "middle": "mean_price > market.mean - market.std",
    },
    otherwise="affordable",
    dept_measures=(
        "min_price",
        "max_price",
        "overall_mean",
        "overall_std",
        "n_quarters",
        "n_sales",
        "n_certs",
    ),
    band_measures=("mean_price", "std_price", "cv_pct", "n_sales", "price_cert_corr"),
)


def _assign_dept_bands(
    gold: DataFrame, banding: Banding, *agg_exprs: Column
) -> DataFrame:
    market_stats = scalar_aggregate(
        gold, struct(avg(PRICE).alias("mean"), stddev_samp(PRICE).alias("std"))
    )
    dept_stats = gold.groupBy("dept").agg(mean_price(), *agg_exprs)
    return dept_stats.withColumn("market", market_stats).withColumn(
        "band", banding.band()
    )


def dept_bands(gold: DataFrame, banding: Banding) -> DataFrame:
    """Return one row per department with its band and the statistics used to assign it."""
    banded_depts = _assign_dept_bands(
        gold,
        banding,
        std_price(),
        *price_range(),
        count("*").alias("n_quarters"),
        *(
            null_if_single_row(sum_or_zero(name)).alias(name)
            for name in ("n_sales", "n_certs")
        ),
        null_if_single_row(price_cert_correlation()).alias("price_cert_corr"),
    )
    overall_stats = {
        f"overall_{name}": round_half_even(col(f"market.{name}"), 2)
        for name in ("mean", "std")
    }
    return banded_depts.withColumns(overall_stats).select(
        "dept", "band", "mean_price", "std_price", *banding.dept_measures
    )


def band_report(gold: DataFrame, banding: Banding) -> DataFrame:
    """Return one row per band, including empty bands, with its departments and energy efficiency measures."""
    banded_gold = gold.join(
        _assign_dept_bands(gold, banding).select("dept", "band"), "dept"
    )
    all_bands = create_local_df(
        gold.sparkSession, [(name,) for name in banding.names], "band string"
    )
    band_stats = (
        banded_gold.unionByName(all_bands, allowMissingColumns=True)
        .groupBy("band")
        .agg(
            sort_array(collect_set("dept")).alias("depts"),
            *column_totals(*CLASS_COLUMNS),
            mean_price(),
            std_price(),
            percent(stddev_samp(PRICE), avg(PRICE), 2).alias("cv_pct"),
            F.sum("n_sales").alias("n_sales"),
            null_if_single_row(price_cert_correlation()).alias("price_cert_corr"),
        )
        .select("*", sales_share(gold), sum_columns(CLASS_COLUMNS).alias("n_homes"))
    )

    n_efficient = sum_columns(map(class_column, banding.efficient_classes))
    n_inefficient = sum_columns(map(class_column, INEFFICIENT_CLASSES))
    ratio = when(
        n_inefficient > 0, round_half_even(try_divide(n_efficient, n_inefficient), 2)
    ).when(col("n_homes") > 0, float("inf"))
    return band_stats.select(
        "band",
        "depts",
        *CLASS_COLUMNS,
        "n_homes",
        percent(n_efficient, "n_homes", 2).alias("efficient_pct"),
        percent(n_inefficient, "n_homes", 2).alias("leaky_pct"),
        ratio.alias("efficient_per_leaky"),
        *banding.band_measures,
    )
