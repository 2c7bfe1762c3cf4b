"""Dashboard metrics, computed from gold as small summary tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide

from homelake.domain import ENERGY_CLASSES, class_column
from homelake.functions.numbers import sum_or_zero
from homelake.operators.frames import unpivot_row, with_rollup_rows

DASHBOARD_COLUMNS = (
    "dept",
    "quarter",
    "year",
    "n_sales",
    "median_price_m2",
    "mean_price_m2",
    "n_certs",
)


def compute_kpis(gold: DataFrame) -> DataFrame:
    """Compute sale and certificate counts and the unweighted mean of median prices, per department and overall."""
    per_dept = gold.groupBy("dept").agg(
        sum_or_zero("n_sales").alias("n_sales"),
        sum_or_zero("n_certs").alias("n_certs"),
        F.sum("median_price_m2").alias("price_sum"),
        count("median_price_m2").alias("n_cells"),
        lit(1).cast("bigint").alias("n_depts"),
    )
    metrics = with_rollup_rows(
        per_dept, [sum_or_zero(name).alias(name) for name in per_dept.columns[1:]]
    )
    mean_price = try_divide("price_sum", "n_cells")
    return metrics.select(
        "level", "dept", "n_sales", "n_certs", mean_price.alias("mean_price"), "n_depts"
    )


def average_class_mix(gold: DataFrame) -> DataFrame:
    """Compute the unweighted mean percentage of each energy class over the cells that have certificates."""
    means = gold.agg(
        count("class_a_pct").alias("n_cells"),
        *(
            avg(f"{class_column(letter)}_pct").alias(letter)
            for letter in ENERGY_CLASSES
        ),
    )
    per_class = unpivot_row(
        "energy_class", {letter: {"mean_pct": col(letter)} for letter in ENERGY_CLASSES}
    )
    return means.select(per_class, "n_cells")


def select_dashboard_columns(gold: DataFrame) -> DataFrame:
    """Select the columns used by the dashboard's table and price series."""
    return gold.select(*DASHBOARD_COLUMNS)
