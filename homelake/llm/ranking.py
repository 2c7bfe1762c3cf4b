"""Weighted quantiles for groups that are too large to sort in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead

from homelake.llm.expressions import SAMPLING_HASH_BITS
from homelake.operators.joins import join_lookup
from homelake.session import materialize

_N_BUCKETS = 1024
_BUCKETS_PER_TASK = 1_000_000


def find_weighted_cutoffs(
    df: DataFrame, targets: DataFrame, group_key: str
) -> DataFrame:
    """Find each group's ``cut`` such that the total weight of rows with ``position <= cut`` is closest to its ``goal``.

    ``df`` has a ``position`` from 0 to ``2 ** SAMPLING_HASH_BITS`` and a ``weight``; ``targets`` has one row per group.
    The result is exact and input rows are not shuffled: each pass sums the weights in 1,024 buckets over the range
    containing the cutoff, then narrows the search to the bucket in which ``goal`` is reached.
    """
    n_tasks = 1 + targets.count() * _N_BUCKETS // _BUCKETS_PER_TASK
    bucket_sql = f"if(n_rows <= {_N_BUCKETS}, position, (position - low) div ((high - low) div {_N_BUCKETS} + 1))"
    window = Window.partitionBy(group_key).orderBy("low")
    ranges = targets.selectExpr(
        group_key,
        "double(goal)",
        "0L AS low",
        f"{2**SAMPLING_HASH_BITS}L AS high",
        "bigint(NULL) AS n_rows",
    )
    while True:
        rows_in_range = join_lookup(
            df.select(group_key, "position", "weight"), ranges, [group_key]
        ).filter("position BETWEEN low AND high")
        buckets = rows_in_range.groupBy(group_key, "goal", expr(bucket_sql)).agg(
            F.min("position").alias("low"),
            F.max("position").alias("high"),
            F.sum("weight").alias("weight"),
            count("*").alias("n_rows"),
        )
        remaining_weight = col("goal") - (F.sum("weight").over(window) - col("weight"))
        ranges = materialize(
            buckets.coalesce(n_tasks)
            .withColumns(
                {"goal": remaining_weight, "is_last": lead("low").over(window).isNull()}
            )
            .filter("goal >= 0 AND (goal < weight OR is_last)")
            .select(
                group_key,
                "goal",
                "low",
                "high",
                "n_rows",
                expr("2 * goal >= weight AS mostly_before"),
            )
        )
        if ranges.filter("low < high").isEmpty():
            return ranges.selectExpr(
                group_key, "if(mostly_before, high, high - 1) AS cut"
            )
