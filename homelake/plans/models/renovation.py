"""Estimate the price effect of an improved energy class from repeat sales of the same parcel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    isnull,
    struct,
    try_divide,
    when,
)

from homelake.domain import HOME_TYPES
from homelake.operators.frames import create_local_df
from homelake.operators.joins import join_lookup
from homelake.operators.order_statistics import exact_median
from homelake.plans.linking.matching import SALE_COLUMNS, match_certificates
from homelake.plans.silver.lots import (
    filter_resale_candidates,
    build_resale_pairs,
    aggregate_lots,
)
from homelake.session import materialize

CLASS_CHANGES = ("improved", "unchanged", "worsened")


def get_rated_resales(lots: DataFrame, certs: DataFrame) -> DataFrame:
    """Return ``quarters``, ``class_change`` and ``growth`` for resale pairs where both sales have an energy class.

    A sale takes the class of its largest lot with a matching certificate. Matching, aggregation and
    pairing each require a shuffle, so parcels that cannot form a pair are filtered out first.
    """
    candidates = materialize(
        filter_resale_candidates(
            lots.select("row_id", "dept", "parcel", "sale_value", *SALE_COLUMNS)
        )
    )
    non_home_lots = candidates.filter(
        isnull("property_type") | ~col("property_type").isin(*HOME_TYPES)
    )
    rated_lots = match_certificates(candidates, certs, prune_certs=True).unionByName(
        non_home_lots, allowMissingColumns=True
    )
    main_lot = F.min(
        when(
            isnotnull("energy_class"),
            struct(-col("floor_area"), "row_id", "energy_class"),
        )
    )
    pairs = build_resale_pairs(
        aggregate_lots(rated_lots, energy_class=main_lot["energy_class"]),
        "energy_class",
    )
    before = col("earlier.energy_class")
    after = col("later.energy_class")
    change = (
        when(after < before, "improved")
        .when(after == before, "unchanged")
        .when(after > before, "worsened")
    )
    return pairs.select(
        concat("earlier.quarter", "later.quarter").alias("quarters"),
        change.alias("class_change"),
        (col("later.price_m2") / col("earlier.price_m2")).alias("growth"),
    ).dropna()


def estimate_renovation_effect(lots: DataFrame, certs: DataFrame) -> DataFrame:
    """Compute the exact median price growth, raw and relative to a baseline, for each of ``CLASS_CHANGES``.

    The baseline is the median growth of parcels whose class was unchanged between the same two quarters. An
    ``effect_factor`` of 1.1 means 10% above the baseline; ``n_compared`` counts the pairs that have a baseline.
    """
    pairs = materialize(get_rated_resales(lots, certs))
    baseline = exact_median(
        pairs.filter("class_change = 'unchanged'"), ["quarters"], "growth"
    )
    compared = join_lookup(pairs, baseline, ["quarters"]).withColumn(
        "effect", try_divide("growth", "median")
    )
    growth = exact_median(pairs, ["class_change"], "growth")
    effect = exact_median(compared, ["class_change"], "effect")
    return (
        create_local_df(
            lots.sparkSession,
            [(change,) for change in CLASS_CHANGES],
            "class_change string",
        )
        .join(
            growth.selectExpr(
                "class_change", "n AS n_pairs", "median AS median_growth"
            ),
            "class_change",
            "left",
        )
        .join(
            effect.selectExpr(
                "class_change", "n AS n_compared", "median AS effect_factor"
            ),
            "class_change",
            "left",
        )
        .fillna(0, ["n_pairs", "n_compared"])
    )
