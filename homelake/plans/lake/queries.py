"""Entry points for the end-to-end lake jobs, run on a directory of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from homelake.plans.lake.stages import Lake
from homelake.plans.silver.national import load_national
from homelake.session import new_scratch_path
from homelake.sources.registers import (
    CERT_PAGES,
    CERT_RECORDS,
    DEED_FILES,
    DEED_LINES,
    DEED_RECORDS,
)

log = logging.getLogger(__name__)


def lake_full_run(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the study pipeline from raw files to gold, and return the stored gold table."""
    lake = Lake.at(spark, lake_dir or new_scratch_path(spark, "lake"))
    for problem in lake.run(
        *(table.read(spark, data_dir) for table in (DEED_FILES, DEED_LINES, CERT_PAGES))
    ):
        log.warning(problem)
    return lake.store.read()


def lake_models_run(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load national silver, publish the hedonic models from it, and return the national and departmental factors."""
    lake = Lake.at(spark, lake_dir or new_scratch_path(spark, "lake"))
    load_national(
        DEED_RECORDS.read(spark, data_dir),
        CERT_RECORDS.read(spark, data_dir),
        lake.silver,
    )
    return (
        lake.publish_models()
        .filter("model <> 'by_quarter'")
        .withColumnRenamed("group", "dept")
    )
