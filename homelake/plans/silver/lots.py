"""Aggregate lots into sales. The register repeats the sale price on each lot, which inflates prices per square metre."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lag,
    struct,
    trunc,
    try_divide,
    when,
)

from homelake.functions.dates import quarter_label
from homelake.functions.text import null_if_token, strip
from homelake.operators.joins import has_hot_key
from homelake.plans.silver.cleaning import clean_sales


def clean_parcel_lots(raw: DataFrame) -> DataFrame:
    """Clean the sales register rows and add a normalized ``parcel`` column."""
    lots = clean_sales(raw, ["row_id", "parcelle"]).withColumn(
        "parcel", strip("parcelle")
    )
    return lots.withColumn("parcel", null_if_token("parcel")).drop("parcelle")


def aggregate_lots(lots: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate ``clean_parcel_lots`` output to one row per sale, computing ``price_m2`` from the total floor area.

    Lots are grouped by parcel, date and price. A lot with a null commune or parcel is treated as a separate sale.
    """
    standalone_lot_id = when(isnull("commune") | isnull("parcel"), col("row_id"))
    default_aggs = {
        "sale_id": F.min("row_id"),
        "n_lots": count("*"),
        "total_area": F.sum("floor_area"),
    }
    return (
        lots.groupBy(
            "dept",
            "commune",
            "parcel",
            "sale_date",
            "sale_value",
            standalone_lot_id.alias("lone_lot"),
        )
        .agg(
            *(
                agg_expr.alias(name)
                for name, agg_expr in (default_aggs | extra_aggs).items()
            )
        )
        .select(
            "sale_id",
            "dept",
            "commune",
            "parcel",
            "sale_date",
            quarter_label("sale_date").alias("quarter"),
            "sale_value",
            "n_lots",
            "total_area",
            try_divide("sale_value", "total_area").alias("price_m2"),
            *extra_aggs,
        )
    )


def build_whole_sales(raw: DataFrame) -> DataFrame:
    """Clean the sales register and aggregate its lots to one row per sale."""
    return aggregate_lots(clean_parcel_lots(raw))


def filter_resale_candidates(lots: DataFrame) -> DataFrame:
    """Prefilter ``lots`` for ``build_resale_pairs``, dropping those whose parcel is unknown or sold in only one quarter.

    Hot parcels (too many lots for one task) bypass the check to avoid shuffling all their lots to one partition.
    """
    keyed_lots = lots.filter("commune IS NOT NULL AND parcel IS NOT NULL")
    is_hot_key = has_hot_key(keyed_lots, ["commune", "parcel"], "row_id")
    parcel_window = Window.partitionBy(
        "commune", "parcel", when(is_hot_key, col("row_id"))
    )
    first_quarter, last_quarter = (
        trunc(agg_fn("sale_date").over(parcel_window), "quarter")
        for agg_fn in (F.min, F.max)
    )
    return (
        keyed_lots.withColumn("may_pair", (first_quarter < last_quarter) | is_hot_key)
        .filter("may_pair")
        .drop("may_pair")
    )


def build_resale_pairs(sales: DataFrame, *extra_cols: str) -> DataFrame:
    """Pair consecutive sales of a parcel in different quarters as ``earlier`` and ``later`` structs.

    Each struct includes ``quarter``, ``price_m2`` and ``extra_cols``. A pair is always the last sale of one quarter and
    the first of a later one, so sales are pre-aggregated to those before the window. Even a heavily skewed parcel
    then contributes only one row per quarter.
    """
    sale_struct = struct("sale_date", "sale_id", "quarter", "price_m2", *extra_cols)
    parcel_window = Window.partitionBy("commune", "parcel").orderBy("quarter")
    return (
        sales.filter("commune IS NOT NULL AND parcel IS NOT NULL AND price_m2 > 0")
        .groupBy("commune", "parcel", "quarter")
        .agg(F.min(sale_struct).alias("later"), F.max(sale_struct).alias("closing"))
        .select(lag("closing").over(parcel_window).alias("earlier"), "later")
        .filter("earlier IS NOT NULL")
    )
