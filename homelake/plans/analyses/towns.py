"""Rank communes by their share of energy-inefficient homes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    row_number,
    zeroifnull,
)

from homelake.functions.ratings import is_inefficient, is_rated
from homelake.operators.joins import join_lookup
from homelake.operators.order_statistics import exact_median
from homelake.session import materialize


def top_leaky_communes(
    sales: DataFrame, certs: DataFrame, top_n: int = 10, min_certs: int = 10
) -> DataFrame:
    """Return the ``top_n`` communes per department by share of F and G homes, with their median price.

    Communes with fewer than ``min_certs`` rated certificates are excluded, as sampling noise dominates their share.
    """
    rank_window = Window.partitionBy("dept").orderBy(
        desc("leaky_share"), desc("n_certs"), "commune"
    )
    top_communes = materialize(
        certs.filter(is_rated() & isnotnull("commune"))
        .groupBy("dept", "commune")
        .agg(count("*").alias("n_certs"), count_if(is_inefficient()).alias("n_leaky"))
        .filter(col("n_certs") >= min_certs)
        .withColumn("leaky_share", col("n_leaky") / col("n_certs"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    top_commune_sales = join_lookup(
        sales, top_communes.select("commune"), ["commune"], "left_semi"
    )
    median_prices = exact_median(top_commune_sales, ["commune"], "price_m2")
    return top_communes.join(median_prices, "commune", "left").select(
        "dept",
        "place",
        "commune",
        "n_certs",
        "n_leaky",
        "leaky_share",
        zeroifnull("n").alias("n_sales"),
        col("median").alias("median_price_m2"),
    )
