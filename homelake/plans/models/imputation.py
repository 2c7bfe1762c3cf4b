"""Impute the energy class of unrated certificates, which the indicators otherwise drop."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, expr, lit, when

from homelake.domain import BASE_CLASS, ENERGY_CLASSES, HOME_TYPES
from homelake.functions.ratings import is_rated
from homelake.functions.text import normalize_category
from homelake.session import materialize

log = logging.getLogger(__name__)

TEST_START_DATE = date(2021, 4, 1)

# Feature name -> (cardinality, SQL expression for the category index). Index 0 means unknown.
_FEATURES = {
    "ghg": (8, f"array_position(array{ENERGY_CLASSES}, ghg_class)"),
    "kind": (3, f"array_position(array{HOME_TYPES}, building_type)"),
    "decade": (
        17,
        "if(annee_construction > 1000, 1 + width_bucket(annee_construction, 1880, 2020, 14), 0)",
    ),
    "size": (
        7,
        "if(heated_area BETWEEN 5 AND 2000, width_bucket(heated_area, 0, 150, 5), 0)",
    ),
}


def _one_hot_encode() -> Column:
    indicators = (
        f"double({name} = {level})"
        for name, (size, _) in _FEATURES.items()
        for level in range(size)
    )
    return array_to_vector(expr(f"array({', '.join(indicators)})"))


def _median_class(classes: Sequence[str]) -> Column:
    """Return the class where cumulative probability reaches 0.5, which minimises the expected error in class steps."""
    cumulative_probs = (
        " + ".join(f"chances[{i}]" for i in range(count))
        for count in range(1, len(classes) + 1)
    )
    cases = (
        f"WHEN {prob} >= 0.5 THEN '{label}'"
        for prob, label in zip(cumulative_probs, classes)
    )
    return expr(f"CASE {' '.join(cases)} END")


def impute_classes(
    certs: DataFrame, test_start_date: date = TEST_START_DATE
) -> DataFrame:
    """Predict the energy class from greenhouse-gas class, building type, age and size with naive Bayes.

    Trains on rated records issued before ``test_start_date``. Returns all other records, deduplicated, with ``role``
    set to ``test`` if their class is known and ``imputed`` otherwise. ``certs`` must include ``annee_construction``.
    """
    role = (
        when(is_rated() & (col("issued_on") < test_start_date), "train")
        .when(is_rated(), "test")
        .otherwise("imputed")
    )
    categories = {"ghg_class": ENERGY_CLASSES, "building_type": HOME_TYPES}
    normalized = certs.withColumns(
        {name: normalize_category(name, values) for name, values in categories.items()}
    )
    records = materialize(
        normalized.select(
            "record_id",
            role.alias("role"),
            when(is_rated(), col("energy_class")).alias("known_class"),
            *(
                expr(f"zeroifnull({index_sql}) AS {name}")
                for name, (_, index_sql) in _FEATURES.items()
            ),
        ).distinct()
    )
    # Aggregate identical examples into one weighted row, so the training set has a few thousand rows at most.
    training = materialize(
        records.filter("role = 'train'").groupBy("known_class", *_FEATURES).count()
    )
    class_counts = dict(training.groupBy("known_class").sum("count").collect())
    classes = sorted(class_counts)
    majority_class = max(classes, key=class_counts.get, default=BASE_CLASS)

    scored = records.filter("role != 'train'").withColumn(
        "predicted_class", lit(majority_class)
    )
    if len(classes) > 1:
        label = array_position(lit(classes), col("known_class")) - 1
        model = NaiveBayes(weightCol="count").fit(
            training.withColumns({"features": _one_hot_encode(), "label": label})
        )
        scored = (
            model.transform(scored.withColumn("features", _one_hot_encode()))
            .withColumn("chances", vector_to_array("probability"))
            .withColumn("predicted_class", _median_class(classes))
        )

    predictions = materialize(
        scored.select("record_id", "role", "known_class", "predicted_class")
    )
    metrics = evaluate_imputation(predictions, majority_class).first()
    log.info("Mean error in letters on the test records: %s", metrics.asDict())
    return predictions


def evaluate_imputation(predictions: DataFrame, baseline_class: str) -> DataFrame:
    """Return one row with the test record count and the model and baseline mean absolute errors, in class steps."""
    metrics = (
        avg(F.abs(F.ascii(prediction) - F.ascii("known_class"))).alias(name)
        for name, prediction in {
            "model": col("predicted_class"),
            "baseline": lit(baseline_class),
        }.items()
    )
    return predictions.filter("role = 'test'").agg(
        F.count("*").alias("n_records"), *metrics
    )
