"""Row count reconciliation across the raw, silver and gold layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from homelake.functions.numbers import sum_or_zero
from homelake.functions.ratings import is_rated
from homelake.plans.silver.cleaning import (
    VALID_CERT_CONDITION,
    VALID_SALE_CONDITION,
    parse_certs,
    parse_sales,
)

_COUNT_CONDITIONS = {
    "n_raw": "true",
    "n_rejected": "fate = 'rejected'",
    "n_silver": "fate != 'rejected'",
    "n_unrated": "fate = 'unrated'",
    "n_no_sales": "fate = 'eligible' AND NOT has_sales",
    "n_gold": "fate = 'eligible' AND has_sales",
}


def _count_row_outcomes(
    parsed: DataFrame, dataset: str, valid_condition: str, is_gold_eligible: Column
) -> DataFrame:
    """Count rows by department, quarter and outcome (rejected, unrated or eligible)."""
    outcome = when(
        expr(valid_condition), when(is_gold_eligible, "eligible").otherwise("unrated")
    ).otherwise("rejected")
    counts = parsed.groupBy(
        coalesce("dept", lit("")).alias("dept"), "quarter", outcome.alias("fate")
    ).count()
    return counts.withColumn("dataset", lit(dataset))


def reconcile_layers(raw_sales: DataFrame, raw_certs: DataFrame) -> DataFrame:
    """Count raw rows per dataset and department by outcome: rejected, unrated, no matching sales, or included in gold.

    Rows with a null department are grouped under the empty string.
    """
    sale_counts = _count_row_outcomes(
        parse_sales(raw_sales), "sales", VALID_SALE_CONDITION, lit(True)
    )
    cert_counts = _count_row_outcomes(
        parse_certs(raw_certs), "certs", VALID_CERT_CONDITION, is_rated()
    )
    has_sales = expr(
        "any(dataset = 'sales' AND fate = 'eligible') OVER (PARTITION BY dept, quarter)"
    )
    return (
        sale_counts.unionByName(cert_counts)
        .withColumn("has_sales", has_sales)
        .groupBy("dataset", "dept")
        .agg(
            *(
                sum_or_zero(when(expr(condition), col("count"))).alias(name)
                for name, condition in _COUNT_CONDITIONS.items()
            )
        )
    )
