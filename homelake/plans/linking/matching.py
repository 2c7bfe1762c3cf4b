"""Rule-based matching of each sale to the certificates issued in its town during the preceding year.

Joining sales to certificates on town would produce a cross product per town. Instead, certificates are first reduced
to non-overlapping validity intervals describing the town's state over time, and a point-in-time join picks the interval
that covers the sale date. Windows run over daily aggregates, so high-volume towns do not make them larger.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char,
    col,
    count_if,
    date_add,
    date_sub,
    lead,
    least,
    max_by,
    try_divide,
    when,
)

from homelake.domain import HOME_TYPES
from homelake.functions.ratings import (
    is_efficient,
    is_inefficient,
    is_rated,
    ratio_to_base_class,
)
from homelake.operators.joins import join_point_in_time
from homelake.operators.order_statistics import exact_median

LOOK_BACK_DAYS = 365

# Columns required on each side of a match.
SALE_COLUMNS = ("sale_date", "commune", "property_type", "floor_area")
CERT_COLUMNS = (
    "record_id",
    "issued_on",
    "commune",
    "building_type",
    "heated_area",
    "energy_class",
)

# Minimum floor areas of medium and large homes, in square metres.
MEDIUM_MIN_AREA = 40
LARGE_MIN_AREA = 90


def truncate_area(area_col: str) -> Column:
    """Round a non-negative area down. It stays a double, as ``floor`` would clamp extreme areas to the same value."""
    return col(area_col) - col(area_col) % 1


def _get_row_id_column(sales: DataFrame) -> str | None:
    """Return the name of the row ID column, if present. Only sales from the register have one."""
    return "row_id" if "row_id" in sales.columns else None


def match_certificates(
    sales: DataFrame,
    certs: DataFrame,
    look_back_days: int = LOOK_BACK_DAYS,
    prune_certs: bool = False,
) -> DataFrame:
    """Match each sold house or flat to the latest prior rated certificate with the same town, type and area.

    The certificate columns are null for unmatched sales. Ties on issue date go to the highest ``record_id``.

    ``prune_certs`` drops certificates that match no sold home before their intervals are built and replicated. Results
    are unchanged, but ``sales`` is scanned once more, so it is worthwhile for a materialized subset of the sales.
    """
    join_keys = ["commune", "property_type", "area"]
    homes = sales.filter(col("property_type").isin(*HOME_TYPES)).withColumn(
        "area", truncate_area("floor_area")
    )
    latest_per_day = (
        certs.filter(
            is_rated()
            & col("building_type").isin(*HOME_TYPES)
            & (col("heated_area") >= 0)
        )
        .withColumns(
            {
                "property_type": col("building_type"),
                "area": truncate_area("heated_area"),
            }
        )
        .groupBy(*join_keys, "issued_on")
        # Encode the class as a number, because aggregating strings would force a sort-based aggregation.
        .agg(
            F.max("record_id").alias("record_id"),
            max_by(F.ascii("energy_class"), "record_id").alias("letter"),
        )
    )
    if prune_certs:
        # Use a sort-merge join: it shares the window's shuffle, and the keys grow with the sales, so never broadcast.
        latest_per_day = latest_per_day.join(
            homes.select(*join_keys).distinct().hint("merge"), join_keys, "left_semi"
        )
    next_issue = lead("issued_on").over(
        Window.partitionBy(*join_keys).orderBy("issued_on")
    )
    intervals = latest_per_day.withColumns(
        {
            "valid_from": col("issued_on"),
            "valid_to": least(
                date_sub(next_issue, 1), date_add("issued_on", look_back_days)
            ),
        }
    )
    matched = join_point_in_time(
        homes,
        intervals,
        join_keys,
        "sale_date",
        block_days=128,
        row_id=_get_row_id_column(sales),
    )
    return matched.select(
        *sales.columns, "record_id", "issued_on", char("letter").alias("energy_class")
    )


def compute_class_price_gaps(matches: DataFrame) -> DataFrame:
    """Compute the median price of matched sales per type, size band and class, and its ratio to the class D median."""
    area = col("floor_area")
    size_band = (
        when(area < MEDIUM_MIN_AREA, "small")
        .when(area < LARGE_MIN_AREA, "medium")
        .otherwise("large")
    )
    group_keys = ["property_type", "size_band"]
    medians = exact_median(
        matches.withColumn("size_band", size_band),
        [*group_keys, "energy_class"],
        "price_m2",
    )
    return medians.select(
        *group_keys,
        "energy_class",
        col("n").alias("n_sales"),
        col("median").alias("median_price_m2"),
        ratio_to_base_class("median", group_keys).alias("ratio_to_d"),
    )


def with_town_energy_profile(
    sales: DataFrame, certs: DataFrame, look_back_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Add the town's ``n_certs``, ``n_efficient``, ``n_leaky`` and ``leaky_share`` over each sale's look-back window.

    A certificate increments the counts on its issue date and decrements them when it leaves the window. The
    running sum of these deltas gives the town's profile on any day.
    """
    counts = {
        "n_certs": F.count("*"),
        "n_efficient": count_if(is_efficient()),
        "n_leaky": count_if(is_inefficient()),
    }
    daily_counts = (
        certs.filter(is_rated())
        .groupBy("commune", "issued_on")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    deltas = daily_counts.selectExpr(
        "*",
        f"stack(2, issued_on, 1, date_add(issued_on, {look_back_days + 1}), -1) AS (valid_from, sign)",
    )

    town_window = Window.partitionBy("commune").orderBy("valid_from", "sign")
    running_window = town_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals = deltas.select(
        "commune",
        "valid_from",
        date_sub(lead("valid_from").over(town_window), 1).alias("valid_to"),
        *(
            F.sum(col(name) * col("sign")).over(running_window).alias(name)
            for name in counts
        ),
    ).filter("n_certs > 0 AND valid_from <= valid_to")

    enriched = join_point_in_time(
        sales,
        intervals,
        ["commune"],
        "sale_date",
        block_days=16,
        row_id=_get_row_id_column(sales),
    )
    return enriched.fillna(0, list(counts)).withColumn(
        "leaky_share", try_divide("n_leaky", "n_certs")
    )
