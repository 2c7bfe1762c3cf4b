"""Certificate-only analyses: energy versus greenhouse-gas class, class by building era, and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from homelake.domain import ENERGY_CLASSES, INEFFICIENT_CLASSES
from homelake.functions.numbers import sum_columns, percent
from homelake.functions.ratings import is_rated
from homelake.plans.gold.indicators import compute_class_mix

# Start year of each building era. From 1975 on, each era begins with a new thermal regulation.
BUILDING_ERAS = {
    "before_1949": 1000,
    "1949_1974": 1949,
    "1975_1988": 1975,
    "1989_2000": 1989,
    "2001_2012": 2001,
    "from_2013": 2013,
}


def energy_ghg_crosstab(certs: DataFrame) -> DataFrame:
    """Count rated certificates per department and energy class, pivoted by greenhouse-gas class."""
    ghg_columns = {
        f"ghg_{ghg_class.lower()}": ghg_class for ghg_class in ENERGY_CLASSES
    }
    crosstab = (
        certs.filter(is_rated())
        .groupBy("dept", "energy_class")
        .agg(
            count("*").alias("n_certs"),
            *(
                count_if(col("ghg_class") == ghg_class).alias(name)
                for name, ghg_class in ghg_columns.items()
            ),
            count_if(col("ghg_class") == col("energy_class")).alias("n_same"),
        )
    )
    return crosstab.withColumns(
        {
            "ghg_other": col("n_certs") - sum_columns(ghg_columns),
            "same_class_pct": percent("n_same", "n_certs", 1),
        }
    ).drop("n_same")


def class_mix_by_era(certs: DataFrame) -> DataFrame:
    """Compute the class distribution per department and building era. ``certs`` must include ``annee_construction``.

    Placeholder years and years after the certificate's issue year map to ``unknown``.
    """
    year_built = col("annee_construction")
    era_cases_desc = (
        when(year_built.between(start_year, col("year")), era)
        for era, start_year in reversed(BUILDING_ERAS.items())
    )
    return compute_class_mix(
        certs.withColumn("era", coalesce(*era_cases_desc, lit("unknown"))),
        ["dept", "era"],
    )


def class_corrections(certs: DataFrame) -> DataFrame:
    """Count certificates with multiple rated versions by their first and latest energy class.

    More corrections out of F and G than into them suggest that ratings are being manipulated.
    """
    version = struct("updated_at", "record_id", "energy_class")
    corrected_certs = (
        certs.filter(is_rated() & isnotnull("cert_id"))
        .groupBy("cert_id")
        .agg(F.min(version).alias("first"), F.max(version).alias("latest"))
        .filter("first.record_id != latest.record_id")
    )
    was_inefficient, is_inefficient = (
        col(name).isin(*INEFFICIENT_CLASSES) for name in ("first_class", "latest_class")
    )
    transition = (
        when(was_inefficient == is_inefficient, "none")
        .when(was_inefficient, "out")
        .otherwise("in")
    )
    return (
        corrected_certs.groupBy(
            expr("first.energy_class AS first_class"),
            expr("latest.energy_class AS latest_class"),
        )
        .agg(count("*").alias("n_certs"))
        .withColumns(
            {
                "letters_gained": F.ascii("first_class") - F.ascii("latest_class"),
                "leaky_move": transition,
            }
        )
    )
