"""Read legacy gold files written by pandas, which have French column names and store counts as doubles."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, nanvl, when, zeroifnull

from homelake.domain import ENERGY_CLASSES, class_column
from homelake.operators.frames import create_local_df, missing_columns
from homelake.plans.gold.dashboard import DASHBOARD_COLUMNS
from homelake.plans.gold.indicators import GOLD_SCHEMA
from homelake.sources.storage import Folder, escape_glob

log = logging.getLogger(__name__)

LEGACY_FILE = "gold_complete.parquet"

# Maps each gold column to its name in the legacy file.
LEGACY_COLUMN_MAPPING = {
    "dept": "departement",
    "year": "annee",
    "quarter": "trimestre",
    "n_sales": "nb_ventes",
    "median_price_m2": "prix_m2_median",
    "mean_price_m2": "prix_m2_mean",
    "n_certs": "dpe_total",
    **{
        f"{class_column(letter)}{unit}": f"classe_{letter}{unit}"
        for unit in ("", "_pct")
        for letter in ENERGY_CLASSES
    },
}


def read_legacy_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read the file at ``path``, or ``LEGACY_FILE`` in that directory, and conform it to the gold schema.

    Any partitions next to the file duplicate its rows and are ignored. Legacy files omit the columns of classes that
    never occur, so these default to 0 in rows with certificates. Missing core columns are logged and set to null.
    """
    file_path = (
        f"{path}/{LEGACY_FILE}" if Folder(spark, path).has(LEGACY_FILE) else path
    )
    legacy = spark.read.parquet(escape_glob(file_path))
    if missing := missing_columns(
        legacy, [LEGACY_COLUMN_MAPPING[name] for name in DASHBOARD_COLUMNS]
    ):
        log.warning("%s lacks the core columns %s", file_path, ", ".join(missing))

    def cast_column(name: str, dtype: str) -> Column:
        value = (
            col(LEGACY_COLUMN_MAPPING[name])
            if LEGACY_COLUMN_MAPPING[name] in legacy.columns
            else lit(None)
        )
        # pandas writes NaN for a missing number.
        return (
            nanvl(value.cast("double"), lit(None))
            if dtype == "double"
            else value.try_cast(dtype)
        )

    gold = legacy.select(
        *(
            cast_column(name, dtype).alias(name)
            for name, dtype in create_local_df(spark, [], GOLD_SCHEMA).dtypes
        )
    )
    class_columns = [name for name in gold.columns if name not in DASHBOARD_COLUMNS]
    has_certs = isnotnull(
        coalesce(*class_columns)
        if LEGACY_COLUMN_MAPPING["n_certs"] in missing
        else "n_certs"
    )
    return gold.withColumns(
        {name: when(has_certs, zeroifnull(name)) for name in class_columns}
    )
