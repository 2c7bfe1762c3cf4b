"""Estimate the price discount, and its uncertainty, where F and G certificates are common.

Each sale is paired with every certificate in its commune, but this many-to-many join is never materialized. A commune
with s sales and c certificates of a class has s * c pairs, whose prices sum to c times the sum of its sale prices.
Pair counts can overflow 64 bits; set ``exact_counts`` to return them as decimals instead of bigints.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    every,
    inline,
    isnotnull,
    lit,
    max_by,
    percentile,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from homelake.domain import BASE_CLASS, ENERGY_CLASSES, INEFFICIENT_CLASSES
from homelake.functions.numbers import count_pairs, round_half_even, percent
from homelake.functions.ratings import has_class, ratio_to_base_class
from homelake.operators.frames import unpivot_row, cast_counts_to_bigint
from homelake.operators.resampling import poisson_bootstrap
from homelake.session import materialize

COMPARED_CLASSES = (BASE_CLASS, *INEFFICIENT_CLASSES)
_COMMUNE_SUM_COLUMNS = tuple(
    f"{measure}_{energy_class}"
    for energy_class in COMPARED_CLASSES
    for measure in ("pairs", "prices")
)


def pair_sums(
    sales: DataFrame,
    certs: DataFrame,
    classes: Sequence[str],
    join_keys: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_pairs`` and ``price_sum`` by ``join_keys``, the sales columns ``group_cols`` and energy class."""
    sales_totals = sales.groupBy(*join_keys, *group_cols).agg(
        count("*").alias("n_sales"), F.sum("price_m2").alias("prices")
    )
    cert_counts = (
        certs.filter(has_class(*classes))
        .groupBy(*join_keys, "energy_class")
        .agg(count("*").alias("n_certs"))
    )
    return sales_totals.join(cert_counts, list(join_keys)).select(
        *join_keys,
        *group_cols,
        "energy_class",
        count_pairs(col("n_sales"), col("n_certs")).alias("n_pairs"),
        (col("prices") * col("n_certs")).alias("price_sum"),
    )


def _pair_means(pair_totals: DataFrame, *group_cols: str) -> DataFrame:
    return pair_totals.groupBy(*group_cols, "energy_class").agg(
        F.sum("n_pairs").alias("n_pairs"),
        (F.sum("price_sum") / F.sum("n_pairs").cast("double")).alias("mean_price_m2"),
    )


def discount_vs_d(
    sales: DataFrame, certs: DataFrame, exact_counts: bool = False
) -> DataFrame:
    """Compute the pair-weighted mean price of D, F and G, and the percentage discount of F and G relative to D."""
    means = _pair_means(pair_sums(sales, certs, COMPARED_CLASSES, ["commune"]))
    rounded_means = means.withColumn(
        "mean_price_m2", round_half_even(col("mean_price_m2"), 2)
    )
    with_base_price = rounded_means.agg(
        collect_list(struct("*")).alias("classes"),
        F.max(when(has_class(BASE_CLASS), col("mean_price_m2"))).alias("base"),
    )
    discount = when(
        ~has_class(BASE_CLASS), percent(col("base") - col("mean_price_m2"), "base", 2)
    )
    result = (
        with_base_price.select(inline("classes"), "base")
        .withColumn("discount_pct", discount)
        .drop("base")
    )
    return result if exact_counts else cast_counts_to_bigint(result, "n_pairs")


def class_gap_by_dept_quarter(
    sales: DataFrame, certs: DataFrame, exact_counts: bool = False
) -> DataFrame:
    """Compute each class's mean price relative to D per department and quarter, joining on commune and quarter."""
    pair_totals = pair_sums(
        sales, certs, ENERGY_CLASSES, ["commune", "quarter"], ["dept"]
    )
    means = _pair_means(pair_totals, "dept", "quarter")
    result = means.withColumn(
        "ratio_to_d", ratio_to_base_class("mean_price_m2", ["dept", "quarter"])
    )
    return result if exact_counts else cast_counts_to_bigint(result, "n_pairs")


def _sum_by_commune(sales: DataFrame, certs: DataFrame) -> DataFrame:
    """Return ``_COMMUNE_SUM_COLUMNS``, the sufficient statistics for the discount, for each commune with pairs."""
    measures = {"pairs": col("n_pairs").cast("double"), "prices": col("price_sum")}
    sum_exprs = [
        F.sum(when(has_class(energy_class), value).otherwise(0.0)).alias(
            f"{measure}_{energy_class}"
        )
        for energy_class in COMPARED_CLASSES
        for measure, value in measures.items()
    ]
    return materialize(
        pair_sums(sales, certs, COMPARED_CLASSES, ["commune"])
        .groupBy("commune")
        .agg(*sum_exprs)
    )


def _compute_discounts(sums: DataFrame) -> DataFrame:
    """Compute the unrounded ``discount_pct`` of F and G for each row of ``sums``."""

    def class_mean_price(energy_class: str) -> Column:
        return try_divide(f"prices_{energy_class}", f"pairs_{energy_class}")

    base_price = class_mean_price(BASE_CLASS)
    exprs_by_class = {
        energy_class: {
            "discount_pct": percent(
                base_price - class_mean_price(energy_class), base_price
            )
        }
        for energy_class in INEFFICIENT_CLASSES
    }
    return sums.select(unpivot_row("energy_class", exprs_by_class), "*").drop(
        *_COMMUNE_SUM_COLUMNS
    )


def _compute_point_estimates(commune_sums: DataFrame) -> DataFrame:
    return _compute_discounts(
        commune_sums.agg(
            count("*").alias("n_communes"),
            *(F.sum(name).alias(name) for name in _COMMUNE_SUM_COLUMNS),
        )
    )


def _leave_one_out_sums(commune_sums: DataFrame) -> DataFrame:
    """For each commune, sum ``_COMMUNE_SUM_COLUMNS`` over all other communes.

    Subtracting a dominant commune from the total would cause catastrophic cancellation, so for the largest commune
    in each column the remaining communes are summed directly.
    """
    largest_communes = commune_sums.agg(
        *(max_by("commune", F.abs(name)).alias(name) for name in _COMMUNE_SUM_COLUMNS)
    ).first()
    is_largest = {
        name: col("commune") == largest_communes[name] for name in _COMMUNE_SUM_COLUMNS
    }
    sums_without_largest = (
        F.sum(when(is_largest[name], 0.0).otherwise(col(name))).alias(f"rest_{name}")
        for name in _COMMUNE_SUM_COLUMNS
    )
    totals = commune_sums.agg(
        *(F.sum(name).alias(name) for name in _COMMUNE_SUM_COLUMNS),
        *sums_without_largest,
    ).first()

    def sum_other_communes(name: str) -> Column:
        return when(is_largest[name], totals[f"rest_{name}"]).otherwise(
            lit(totals[name]) - col(name)
        )

    return commune_sums.select(
        *(sum_other_communes(name).alias(name) for name in _COMMUNE_SUM_COLUMNS)
    )


def discount_standard_error(sales: DataFrame, certs: DataFrame) -> DataFrame:
    """Compute the F and G discounts with their jackknife standard error and leave-one-commune-out range."""
    commune_sums = _sum_by_commune(sales, certs)
    jackknife_stats = (
        _compute_discounts(_leave_one_out_sums(commune_sums))
        .groupBy("energy_class")
        .agg(
            sqrt((count("*") - 1) * var_pop("discount_pct")).alias("std_error"),
            F.min("discount_pct").alias("min_without_one"),
            F.max("discount_pct").alias("max_without_one"),
            every(isnotnull("discount_pct")).alias("all_defined"),
        )
        .filter("all_defined")
    )
    return (
        _compute_point_estimates(commune_sums)
        .join(jackknife_stats, "energy_class", "left")
        .select(
            "energy_class",
            "n_communes",
            "discount_pct",
            "std_error",
            "min_without_one",
            "max_without_one",
        )
    )


def discount_confidence_interval(
    sales: DataFrame,
    certs: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute the F and G discounts with a percentile bootstrap confidence interval.

    Whole communes are resampled (a cluster bootstrap) because pairs within a commune are not independent. The
    ``n_resamples`` output column counts the resamples in which the discount was defined.
    """
    commune_sums = _sum_by_commune(sales, certs)
    tail_prob = (1 - confidence) / 2
    bootstrap_stats = (
        _compute_discounts(
            poisson_bootstrap(
                commune_sums, "commune", _COMMUNE_SUM_COLUMNS, n_resamples, seed
            )
        )
        .groupBy("energy_class")
        .agg(
            percentile("discount_pct", tail_prob).alias("ci_low"),
            percentile("discount_pct", 1 - tail_prob).alias("ci_high"),
            stddev_samp("discount_pct").alias("std_error"),
            count("discount_pct").alias("n_resamples"),
        )
    )
    return (
        _compute_point_estimates(commune_sums)
        .join(bootstrap_stats, "energy_class", "left")
        .fillna({"n_resamples": 0})
        .select(
            "energy_class",
            "n_communes",
            "discount_pct",
            "ci_low",
            "ci_high",
            "std_error",
            "n_resamples",
        )
    )
