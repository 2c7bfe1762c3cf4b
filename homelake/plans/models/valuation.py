"""Predict home prices from location, size, type and town energy profile, and evaluate on later sales.

Log price is modelled as a town intercept plus feature effects, which are estimated by within-town regression.
The intercept is the town's median residual, making it robust to nominal prices and bulk sales. It is shrunk
towards the department's intercept when the town has few sales.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    exp,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    zeroifnull,
)

from homelake.domain import HOME_TYPES, HOUSE
from homelake.operators.frames import scalar_aggregate
from homelake.operators.joins import join_lookup
from homelake.operators.least_squares import fit
from homelake.operators.order_statistics import exact_median
from homelake.plans.linking.matching import with_town_energy_profile
from homelake.session import materialize

log = logging.getLogger(__name__)

TEST_START_DATE = date(2021, 7, 1)

# The combined feature effect and the town offset are each capped at a price factor of e^1.5 (about 4.5).
_MAX_RESIDUAL = 1.5
# The number of sales at which a town's own intercept gets 50% weight.
_TOWN_SHRINKAGE = 1.0

# Shares are smoothed with a pseudocount of ten certificates; ``certified`` lets the regression centre them.
_FEATURES = {
    "house": f"double(property_type = '{HOUSE}')",
    "log_area": "ln(greatest(9, least(floor_area, 1000)) / 70)",
    "leaky": "n_leaky / (n_certs + 10)",
    "efficient": "n_efficient / (n_certs + 10)",
    "certified": "n_certs / (n_certs + 10)",
    "years_on": "greatest(-5, least(days_on / 365, 1))",
}
_IS_TRAINING = "days_on < 0"


def _clip_residual(residual: Column) -> Column:
    return greatest(
        lit(-_MAX_RESIDUAL), least(zeroifnull(residual), lit(_MAX_RESIDUAL))
    )


def _with_dept_median(
    homes: DataFrame, medians: DataFrame, output_col: str
) -> DataFrame:
    """Add the department median, falling back to the national median (the row with an empty ``dept``)."""
    national_median = scalar_aggregate(medians.filter("dept = ''"), F.max("median"))
    joined = join_lookup(
        homes, medians.select("dept", col("median").alias(output_col)), ["dept"], "left"
    )
    return joined.withColumn(output_col, coalesce(output_col, national_median))


def _fit_predict(homes: DataFrame) -> DataFrame:
    baselines = exact_median(
        homes.filter(_IS_TRAINING), ["dept"], "price_m2", levels=[["dept"], ["''"]]
    )
    homes = _with_dept_median(homes, baselines, "baseline_price_m2").withColumn(
        "log_price", F.log("price_m2")
    )

    # Downweight sales far from their department's median so that nominal prices do not bias the coefficients.
    weight = expr("pow(1 + pow(log_price - ln(baseline_price_m2), 2), -2)")
    training = homes.filter(f"{_IS_TRAINING} AND log_price < double('inf')").withColumn(
        "trust", weight
    )
    coefficients = fit(
        training, list(_FEATURES), "log_price", ["dept", "town"], "trust"
    ).coefficients
    feature_effect = _clip_residual(
        sum(col(name) * float(coef) for name, coef in zip(_FEATURES, coefficients))
    )

    residuals = homes.filter(_IS_TRAINING).withColumn(
        "level", col("log_price") - feature_effect
    )
    intercepts = exact_median(
        residuals,
        ["dept", "town"],
        "level",
        [["dept", "town"], ["dept", "''"], ["''", "''"]],
    )
    test_homes = _with_dept_median(
        homes.filter(f"NOT {_IS_TRAINING}"),
        intercepts.filter("town = ''"),
        "dept_level",
    )
    town_offset = _clip_residual(
        (col("median") - col("dept_level")) * col("n") / (col("n") + _TOWN_SHRINKAGE)
    )
    predicted = exp(col("dept_level") + town_offset + feature_effect).alias(
        "predicted_price_m2"
    )
    with_intercepts = join_lookup(test_homes, intercepts, ["dept", "town"], "left")
    return with_intercepts.select("row_id", "price_m2", "baseline_price_m2", predicted)


def predict_prices(
    sales: DataFrame, certs: DataFrame, test_start_date: date = TEST_START_DATE
) -> DataFrame:
    """Train on homes sold before ``test_start_date`` and return baseline and predicted prices for the rest.

    The baseline is the department's median training price. Homes with no town are grouped under a placeholder town.
    """
    home_sales = sales.filter(
        col("property_type").isin(*HOME_TYPES) & (col("price_m2") > 0)
    )
    features = (
        with_town_energy_profile(home_sales, certs)
        .withColumn("days_on", datediff("sale_date", lit(test_start_date)))
        .withColumns(
            {name: expr(feature_sql) for name, feature_sql in _FEATURES.items()}
        )
        .selectExpr(
            "row_id",
            "dept",
            "coalesce(commune, '?') AS town",
            "price_m2",
            "days_on",
            *_FEATURES,
        )
    )
    predictions = materialize(_fit_predict(materialize(features)))
    log.info(
        "Median absolute log error on the later sales: %s",
        evaluate_predictions(predictions).first().asDict(),
    )
    return predictions


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the test sale count and the median absolute log error of the model and the baseline."""
    metrics = (
        percentile_approx(F.abs(F.log(prediction_col) - F.log("price_m2")), 0.5).alias(
            name
        )
        for name, prediction_col in {
            "model": "predicted_price_m2",
            "baseline": "baseline_price_m2",
        }.items()
    )
    return predictions.agg(count("*").alias("n_sales"), *metrics)
