"""Mergeable quantile sketches stored as tables of bucket counts, based on DDSketch (Masson, Rim and Lee, 2019).

Values are counted in geometrically growing buckets. Sketches are merged by summing their counts, so quantile
estimates are independent of how rows were split across tasks or batches and have at most 1% relative error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, when

RELATIVE_ERROR = 0.01
# Smaller values are treated as zero, so values up to a billion need fewer than 1,500 buckets.
SMALLEST_VALUE = 1e-4

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_quantile_sketch(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a sketch of the non-negative column ``value_col`` for each group, as ``bucket`` and ``count`` rows."""
    bucket_index = ceil(
        F.log(col(value_col) / SMALLEST_VALUE) / log(_BUCKET_GROWTH_FACTOR)
    )
    return df.groupBy(
        *group_cols,
        when(col(value_col) > SMALLEST_VALUE, bucket_index)
        .otherwise(0)
        .alias("bucket"),
    ).count()


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches into one per group by summing their bucket counts."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's ``n_values`` and estimates for ``quantiles``, a mapping of column name to probability."""
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = sketches.withColumns(
        {
            "up_to": F.sum("count").over(group_window.orderBy("bucket")),
            "n_values": F.sum("count").over(group_window),
        }
    )
    bucket_value = when(
        col("bucket") > 0,
        SMALLEST_VALUE
        * F.pow(_BUCKET_GROWTH_FACTOR, "bucket")
        * 2
        / (1 + _BUCKET_GROWTH_FACTOR),
    ).otherwise(0.0)
    reaches_quantile = {
        name: col("up_to") >= quantile * col("n_values")
        for name, quantile in quantiles.items()
    }
    return cumulative_counts.groupBy(*group_cols, "n_values").agg(
        *(
            F.min(when(reaches_quantile[name], bucket_value)).alias(name)
            for name in quantiles
        )
    )
