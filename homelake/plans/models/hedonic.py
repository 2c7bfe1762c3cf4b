"""Hedonic regressions that estimate the effect of energy class on the price of otherwise comparable homes."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, isnotnull, lit, log

from homelake.domain import ALL, BASE_CLASS, ENERGY_CLASSES, HOUSE, class_column
from homelake.functions.ratings import has_class, is_efficient, is_inefficient
from homelake.operators.frames import create_local_df, unpivot_row
from homelake.operators.least_squares import fit, fit_per_group
from homelake.session import materialize
from homelake.sources.tables import Table

# Prices per square metre outside this range indicate token prices or whole-building sales.
PLAUSIBLE_PRICE_RANGE = (100.0, 50_000.0)

_FACTOR_COLUMNS = {
    "efficient": "efficient_factor",
    "leaky": "leaky_factor",
    "log_area": "area_factor",
}


def _prepare_observations(matches: DataFrame) -> DataFrame:
    valid_matches = matches.filter(
        isnotnull("record_id") & col("price_m2").between(*PLAUSIBLE_PRICE_RANGE)
    )
    return valid_matches.withColumns(
        {"log_price": log("price_m2"), "log_area": log("floor_area")}
    )


def fit_class_effects(matches: DataFrame) -> DataFrame:
    """Estimate price factors for each class relative to D, for houses relative to flats, and for log area.

    The model uses department-by-quarter fixed effects. A factor of 1.1 means a 10% higher price; it is null if it is
    not identifiable from the data.
    """
    dummies = {
        class_column(letter): has_class(letter)
        for letter in ENERGY_CLASSES
        if letter != BASE_CLASS
    }
    dummies["house"] = col("property_type") == HOUSE
    terms = [*dummies, "log_area"]
    observations = _prepare_observations(matches).withColumns(
        {name: dummy.cast("double") for name, dummy in dummies.items()}
    )
    model = fit(observations, terms, "log_price", absorb=["dept", "quarter"])
    effects = [
        (term, float(factor) if is_identified else None, model.n)
        for term, factor, is_identified in zip(
            terms, np.exp(model.coefficients), model.determined
        )
    ]
    return create_local_df(
        matches.sparkSession,
        effects,
        "term string, price_factor double, n_sales bigint",
    )


def _fit_effects_by(
    matches: DataFrame, key: str, absorb: list[str], per_term: bool
) -> DataFrame:
    dummies = {
        "efficient": is_efficient().cast("double"),
        "leaky": is_inefficient().cast("double"),
    }
    observations = _prepare_observations(matches).withColumns(dummies)
    models = fit_per_group(
        observations, [key], list(_FACTOR_COLUMNS), "log_price", absorb, per_term
    )
    factors = (
        exp(col("coefficients")[i]).alias(factor)
        for i, factor in enumerate(_FACTOR_COLUMNS.values())
    )
    return models.select(key, col("n").alias("n_sales"), *factors, "rmse")


def fit_effects_by_dept(matches: DataFrame, min_sales: int = 30) -> DataFrame:
    """Estimate price factors of efficient and inefficient homes relative to C-E, per department with enough sales."""
    return _fit_effects_by(matches, "dept", [], per_term=False).filter(
        col("n_sales") >= min_sales
    )


def fit_effects_by_quarter(matches: DataFrame) -> DataFrame:
    """Estimate price factors of efficient and inefficient homes per quarter, with town-by-type fixed effects.

    A ``leaky_factor`` that falls from quarter to quarter is direct evidence that buyers anticipate stricter rules. Each
    factor is reported if the quarter's sales identify it, regardless of the others; ``n_sales`` gives the sample size.
    """
    return _fit_effects_by(
        matches, "quarter", ["commune", "property_type"], per_term=True
    )


def publish(matches: DataFrame, gold_dir: str, replace: bool = True) -> DataFrame:
    """Write the national, department and quarterly models to gold. Existing ones are kept if ``replace`` is false.

    Returns the stored results with columns ``model``, ``group`` (all, a department or a quarter), ``term``,
    ``price_factor`` and ``n_sales``.
    """
    required_columns = (
        "dept",
        "quarter",
        "commune",
        "property_type",
        "floor_area",
        "price_m2",
        "record_id",
        "energy_class",
    )
    observations = materialize(_prepare_observations(matches).select(*required_columns))

    def publish_table(name: str, effects: DataFrame) -> DataFrame:
        table = Table.shaped_like(effects, f"{gold_dir}/{name}")
        if replace or not table.folder.exists():
            table.overwrite(effects)
        return table.read()

    def publish_grouped(key: str, effects: DataFrame) -> DataFrame:
        terms = unpivot_row(
            "term",
            {
                term: {"price_factor": col(factor)}
                for term, factor in _FACTOR_COLUMNS.items()
            },
        )
        return publish_table(f"hedonic_by_{key}", effects).select(
            lit(f"by_{key}"), key, terms, "n_sales"
        )

    national = publish_table("hedonic_effects", fit_class_effects(observations))
    labelled = national.select(
        lit("national").alias("model"), lit(ALL).alias("group"), "*"
    )
    by_dept = publish_grouped("dept", fit_effects_by_dept(observations))
    return labelled.union(by_dept).union(
        publish_grouped("quarter", fit_effects_by_quarter(observations))
    )
