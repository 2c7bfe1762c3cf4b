"""Single-pass bootstrap resampling."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

# Poisson(1) CDF, truncated where the remaining tail probability is below 1e-9.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def poisson_bootstrap(
    df: DataFrame, key_col: str, sum_cols: Sequence[str], n_resamples: int, seed: int
) -> DataFrame:
    """Return one row per bootstrap ``resample`` of ``df`` with the weighted sums of ``sum_cols``.

    Each row gets an independent Poisson(1) weight in each resample, which approximates sampling with replacement
    without coordination across rows. Weights derive from a hash of ``key_col``, so task retries are deterministic.
    """
    uniform = shiftrightunsigned(xxhash64(key_col, "resample", lit(seed)), 11) / float(
        2**53
    )
    weight_sql = " + ".join(
        f"int(uniform >= {threshold!r}D)" for threshold in _POISSON_CDF
    )
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, key_col)
        .withColumn("resample", explode(sequence(lit(1), lit(n_resamples))))
        .withColumn("uniform", uniform)
        .withColumn("times", expr(weight_sql))
        .groupBy("resample")
        .agg(*(F.sum(col("times") * col(name)).alias(name) for name in sum_cols))
    )
