"""Exact iterative sigma clipping on a log scale, usually in two passes regardless of the number of iterations.

Clipping runs on each group's histogram. If a clipping bound falls inside a bin, the result is only an estimate,
so the next pass splits the bins near the estimated bounds into narrow slices, and also at the bounds themselves.
Once no bound falls inside a bucket (a bin or a subdivision of one), the result matches row-level clipping. A task
only sees a group's buckets, whose count depends on the bins and slices rather than on the row count.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr, floor, log

from homelake.operators.joins import join_lookup
from homelake.session import cached, materialize

# Pickle this module by value so tasks can call ``_clip`` without the library being installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bins per log unit, slices per bin, and the number of bins to slice on each side of an estimated bound.
_N_BINS = 1024
_N_SLICES = 8192
_N_NEIGHBOURS = 4
_CLIP_RESULT_SCHEMA = "n_rounds int, n_kept bigint, n_removed bigint, min double, max double, mean double, guesses array<double>"


def _summarize_buckets(binned_df: DataFrame, by: list[str]) -> DataFrame:
    """Return one row per bucket with the min, max and moments of its values and their logarithms."""
    # Offsets from the bin's lower edge keep the sums small, which avoids rounding errors.
    offset = f"log - bin / {_N_BINS}"
    return binned_df.groupBy(*by).agg(
        expr("count(*) AS n"),
        expr(f"bin / {_N_BINS} + avg({offset}) AS centre"),
        expr(f"count(*) * var_pop({offset}) AS scatter"),
        expr("ln(min(value)) AS lowest"),
        expr("ln(max(value)) AS highest"),
        expr("min(value) AS min"),
        expr("max(value) AS max"),
        expr("sum(value) AS total"),
    )


def _refine_buckets(binned_df: DataFrame, bounds_df: DataFrame, key: str) -> DataFrame:
    nearby_bins_sql = f"explode(sequence(floor(guess * {_N_BINS}) - {_N_NEIGHBOURS}, floor(guess * {_N_BINS}) + {_N_NEIGHBOURS})) AS bin"
    bins_to_split_df = (
        bounds_df.selectExpr("*", nearby_bins_sql)
        .groupBy(key, "bin")
        .agg(collect_set("guess").alias("guesses"))
    )
    sliced_df = join_lookup(
        binned_df, materialize(bins_to_split_df), [key, "bin"], "left"
    ).selectExpr(
        "*",
        f"if(guesses IS NULL, NULL, floor(log * {_N_BINS * _N_SLICES})) AS slice",
        "array_position(sort_array(array_append(guesses, log)), log) AS place_among_guesses",
        "array_contains(guesses, log) AS is_guess",
    )
    return _summarize_buckets(
        sliced_df, [key, "bin", "slice", "place_among_guesses", "is_guess"]
    )


def _clip(buckets: pd.DataFrame, n_sigma: float) -> dict:
    """Sigma-clip one group, keeping or dropping whole buckets. ``guesses`` lists the bounds, or is empty if exact."""
    n, log_mean, sum_sq_dev, log_min, log_max = (
        buckets[["n", "centre", "scatter", "lowest", "highest"]].to_numpy().T
    )
    is_inlier = np.ones(len(buckets), dtype=bool)
    n_rounds, bounds, is_exact = 0, [], True
    while log_min[is_inlier].min() < log_max[is_inlier].max():
        mean = np.average(log_mean[is_inlier], weights=n[is_inlier])
        variance = (sum_sq_dev + n * (log_mean - mean) ** 2)[is_inlier].sum() / (
            n[is_inlier].sum() - 1
        )
        threshold = n_sigma * np.sqrt(variance)
        for bound in (mean - threshold, mean + threshold):
            is_exact &= not (
                is_inlier
                & (log_min < log_max)
                & (log_min <= bound)
                & (bound <= log_max)
            ).any()
            bounds.append(bound)
        is_outlier = is_inlier & (np.abs(log_mean - mean) > threshold)
        if not is_outlier.any():
            break
        is_inlier &= ~is_outlier
        n_rounds += 1

    inliers = buckets[is_inlier]
    return {
        "n_rounds": n_rounds,
        "n_kept": inliers["n"].sum(),
        "n_removed": buckets["n"][~is_inlier].sum(),
        "min": inliers["min"].min(),
        "max": inliers["max"].max(),
        "mean": inliers["total"].sum() / inliers["n"].sum(),
        "guesses": [] if is_exact else bounds,
    }


def clip_log_outliers(
    df: DataFrame, key: str, value_col: str, n_sigma: float = 3.0
) -> DataFrame:
    """Iteratively drop values more than ``n_sigma`` standard deviations from their group's mean on a log scale.

    Groups are defined by the string column ``key``. Rows with a null key or without a positive, finite value are
    ignored. Returns ``n_rounds`` (the iterations that removed values), ``n_kept``, ``n_removed``, and the ``min``,
    ``max`` and ``mean`` of the values that remain at convergence.
    """
    if n_sigma < 1:
        raise ValueError("deviations below 1 could remove every value")

    def clip_group(group_key: tuple, buckets: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{key: group_key[0], **_clip(buckets, n_sigma)}])

    is_valid = f"{key} IS NOT NULL AND value > 0 AND value < double('inf')"
    with cached(
        df.select(key, col(value_col).alias("value")).where(is_valid)
    ) as values_df:
        binned_df = values_df.withColumn("log", log("value")).withColumn(
            "bin", floor(col("log") * _N_BINS)
        )
        buckets_df, bounds_df = _summarize_buckets(binned_df, [key, "bin"]), None
        while True:
            result_df = materialize(
                buckets_df.groupBy(key).applyInPandas(
                    clip_group, f"{key} string, {_CLIP_RESULT_SCHEMA}"
                )
            )
            new_bounds_df = result_df.select(key, explode("guesses").alias("guess"))
            if new_bounds_df.isEmpty():
                return result_df.drop("guesses")
            bounds_df = (
                new_bounds_df if bounds_df is None else bounds_df.union(new_bounds_df)
            )
            buckets_df = _refine_buckets(binned_df, bounds_df, key)
