"""Single-pass approximate aggregations for very large tables, shuffling only small summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    zeroifnull,
)

from homelake.domain import ALL
from homelake.functions.numbers import sum_or_zero
from homelake.operators.frames import scalar_aggregate, with_rollup_rows
from homelake.session import materialize

QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# Pre-merge sketches in groups of 256 partitions so that no single task has to merge them all.
_TASK_GROUP = "spark_partition_id() div 256 AS task_group"


def price_quantiles(sales: DataFrame, sketch_size: int = 8192) -> DataFrame:
    """Estimate price quantiles per year, by department and overall, from merged KLL sketches.

    At the default sketch size, the normalized rank error is within 0.04% with 99% confidence.
    """
    sketches = sales.groupBy("dept", "year", expr(_TASK_GROUP)).agg(
        count("*").alias("n_sales"),
        kll_sketch_agg_double("price_m2", sketch_size).alias("sketch"),
    )
    return (
        sketches.selectExpr(
            f"stack(2, 'dept', dept, '{ALL}', '{ALL}') AS (level, dept)",
            "year",
            "n_sales",
            "sketch",
        )
        .groupBy("level", "dept", "year")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
        .withColumns(
            {
                name: kll_sketch_get_quantile_double("sketch", lit(q))
                for name, q in QUANTILES.items()
            }
        )
        .drop("sketch")
    )


def distinct_certs(certs: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate distinct certificate and commune counts, per department and overall.

    Overall counts come from merging the per-department HyperLogLog sketches. With 2^15 registers, the relative
    standard error is 0.6%.
    """
    source_cols = {"est_certs": "cert_id", "est_communes": "commune"}
    sketches = certs.groupBy("dept", expr(_TASK_GROUP)).agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_agg(column, precision).alias(name)
            for name, column in source_cols.items()
        ),
    )
    merge_exprs = [
        sum_or_zero("n_rows").alias("n_rows"),
        *(hll_union_agg(name).alias(name) for name in source_cols),
    ]
    estimates = {name: zeroifnull(hll_sketch_estimate(name)) for name in source_cols}
    return with_rollup_rows(
        materialize(sketches.groupBy("dept").agg(*merge_exprs)), merge_exprs
    ).withColumns(estimates)


def busy_communes(sales: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the communes that account for at least ``min_share`` of sales with a non-null commune.

    These heavy hitters dominate pair-weighted results. Commune cardinality is low enough for each task to count
    them all, so exact counts are as cheap as a sketch.
    """
    counts = materialize(
        sales.groupBy("commune").agg(count("*").alias("est_sales"))
    ).filter("commune IS NOT NULL")
    with_total = counts.withColumn(
        "n_total", scalar_aggregate(counts, F.sum("est_sales"))
    )
    return with_total.filter(col("est_sales") >= col("n_total") * min_share)
