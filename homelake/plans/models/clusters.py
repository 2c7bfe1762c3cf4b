"""Cluster towns into market segments by price level and energy class mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, count, expr, lit, log

from homelake.functions.ratings import is_efficient, is_inefficient, is_rated
from homelake.session import materialize

FEATURE_COLUMNS = ("mean_log_price", "efficient_share", "leaky_share")


def build_town_features(
    sales: DataFrame, certs: DataFrame, min_rows: int = 5
) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` for towns with at least ``min_rows`` each of priced sales and rated certificates."""
    has_min_rows = (count("*") >= min_rows).alias("enough")
    mean_log_price = avg(log("price_m2")).alias("mean_log_price")
    prices = (
        sales.filter("price_m2 > 0")
        .groupBy("commune")
        .agg(mean_log_price, has_min_rows)
    )
    class_mix = (
        certs.filter(is_rated())
        .groupBy("commune")
        .agg(
            avg(is_efficient().cast("int")).alias("efficient_share"),
            avg(is_inefficient().cast("int")).alias("leaky_share"),
            has_min_rows,
        )
    )
    return (
        prices.filter("enough")
        .join(class_mix.filter("enough"), "commune")
        .select("commune", *FEATURE_COLUMNS)
    )


def cluster_towns(
    sales: DataFrame, certs: DataFrame, n_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each town's features and k-means ``segment``, fitted on z-scores and numbered from 1 by ascending price."""
    towns = materialize(
        build_town_features(sales, certs).sortWithinPartitions("commune")
    )
    stat_exprs = (
        expr(f"struct(avg({c}), if(min({c}) < max({c}), stddev_pop({c}), NULL)) AS {c}")
        for c in FEATURE_COLUMNS
    )
    feature_stats = {
        name: tuple(stats)
        for name, stats in towns.agg(*stat_exprs).first().asDict().items()
        if stats[1]
    }
    if not feature_stats:
        return towns.withColumn("segment", lit(1))

    z_scores = array(
        *((col(name) - mean) / stddev for name, (mean, stddev) in feature_stats.items())
    )
    points = towns.withColumn("features", array_to_vector(z_scores))
    model = KMeans(k=n_segments, seed=seed, maxIter=200, tol=2e-3).fit(points)
    predictions = model.transform(points)

    cluster_prices = (
        predictions.groupBy("prediction")
        .agg(avg("mean_log_price").alias("level"))
        .collect()
    )
    clusters_by_price = [
        row.prediction
        for row in sorted(cluster_prices, key=lambda row: (row.level, row.prediction))
    ]
    segment = array_position(lit(clusters_by_price), col("prediction")).cast("int")
    return predictions.select("commune", *FEATURE_COLUMNS, segment.alias("segment"))
