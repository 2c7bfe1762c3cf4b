"""Data quality checks for the gold table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    every,
    isnull,
    lit,
    size,
    sort_array,
    when,
    zeroifnull,
)

from homelake.domain import STUDY_DEPTS
from homelake.operators.frames import create_local_df, missing_columns, scalar_aggregate
from homelake.operators.profiling import profile_columns
from homelake.plans.gold.dashboard import DASHBOARD_COLUMNS
from homelake.session import materialize
from homelake.sources.tables import Table

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("n_sales", "n_certs")
_MEASURES = ("n_sales", "median_price_m2", "mean_price_m2", "n_certs")
_LISTED_COLUMNS = ("year", "n_sales", "median_price_m2", "n_certs")


def profile_measures(gold: DataFrame) -> DataFrame:
    """Report the null count, range, mean and total of each gold measure, and log gold's coverage and first rows."""
    if missing := missing_columns(gold, DASHBOARD_COLUMNS):
        log.warning("Gold lacks the core columns %s", ", ".join(missing))
        gold = gold.withColumns(dict.fromkeys(missing, lit(None).cast("double")))

    keys = ("dept", "quarter", "year")
    key_values = gold.agg(
        *(sort_array(collect_set(key)).alias(key) for key in keys)
    ).first()
    log.info("Gold covers departments %s, quarters %s and years %s", *key_values)
    if log.isEnabledFor(logging.INFO):
        log.info("First gold rows: %s", gold.orderBy("dept", "quarter").take(3))

    total = when(
        col("column_name").isin(*_COUNT_COLUMNS), zeroifnull("sum_value").cast("bigint")
    )
    return profile_columns(gold, _MEASURES, _MEASURES, "gold").select(
        col("column_name").alias("measure"),
        "n_rows",
        "n_null",
        "min_value",
        "max_value",
        "mean_value",
        total.alias("total"),
        *(lit(len(key_values[key])).cast("bigint").alias(f"n_{key}s") for key in keys),
    )


def describe_structure(
    table: Table, listed_columns: Sequence[str] = _LISTED_COLUMNS
) -> DataFrame:
    """Report each column's type, partition flag and distinct count, using the stored rather than the declared schema.

    Also returns the distinct values of ``listed_columns``, which must be integer-valued.
    """
    stored, partition_columns = table.discover()
    columns = create_local_df(
        table.spark,
        [
            (name, data_type, name in partition_columns)
            for name, data_type in stored.dtypes
        ],
        "column_name string, data_type string, is_partition boolean",
    )

    # Adding 0 normalizes -0.0 to 0.0; otherwise they would count as two values once cast to string.
    string_casts = (
        f"string({name}{' + 0' if dtype == 'double' else ''}) AS {name}"
        for name, dtype in stored.dtypes
    )
    values = (
        stored.selectExpr(*string_casts)
        .unpivot([], None, "column_name", "value")
        .dropna()
        .distinct()
    )
    is_listed = col("column_name").isin(*listed_columns)
    integer_value = when(is_listed, col("value").try_cast("double").try_cast("bigint"))
    return (
        columns.join(
            values.groupBy("column_name").agg(
                count("*").alias("n_distinct"),
                sort_array(collect_set(integer_value)).alias("numbers"),
            ),
            "column_name",
            "left",
        )
        .fillna({"n_distinct": 0})
        .withColumn("distinct_values", when(is_listed, coalesce("numbers", array())))
        .drop("numbers")
    )


def find_coverage_gaps(gold: DataFrame) -> DataFrame:
    """List the quarters that are missing for each department but present for another."""
    dept_quarters = materialize(gold.select("dept", "quarter").distinct())
    return (
        dept_quarters.groupBy("dept")
        .agg(collect_set("quarter").alias("found"))
        .withColumn("expected", scalar_aggregate(dept_quarters, collect_set("quarter")))
        .select(
            "dept",
            size("found").cast("bigint").alias("n_quarters"),
            size("expected").cast("bigint").alias("n_expected"),
            sort_array(array_except("expected", "found")).alias("missing_quarters"),
        )
    )


def check_scope(
    gold: DataFrame, expected_depts: Sequence[str] = STUDY_DEPTS
) -> DataFrame:
    """Report each department as ``ok``, ``missing`` or ``unexpected``; ``scope_ok`` is true if all are ``ok``."""
    actual = gold.groupBy("dept").agg(count_distinct("quarter").alias("n_rows"))
    expected = create_local_df(
        gold.sparkSession,
        {(dept, True) for dept in expected_depts},
        "dept string, wanted boolean",
    )
    status = (
        when(isnull("n_rows"), "missing")
        .when(isnull("wanted"), "unexpected")
        .otherwise("ok")
    )
    compared = materialize(
        actual.join(expected, "dept", "full")
        .select("dept", status.alias("status"), "n_rows")
        .fillna({"n_rows": 0})
    )
    return compared.withColumn(
        "scope_ok", scalar_aggregate(compared, every(col("status") == "ok"))
    )
