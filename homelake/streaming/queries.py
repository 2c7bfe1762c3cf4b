"""Entry points that run the streaming jobs on a directory of input tables.

Each job stores its tables and checkpoint in ``lake_dir``, so a later call with the same directory processes only
new files. It stops once all available input is processed and returns the contents of its output table.
"""

from pyspark.sql import DataFrame, SparkSession

from homelake.session import new_scratch_path
from homelake.sources.registers import CERT_PAGES, CERT_RECORDS, DEED_RECORDS
from homelake.streaming.pages import load_arriving_pages, load_distinct_certs
from homelake.streaming.registers import (
    keep_gold_current,
    monitor_arrivals,
    track_class_counts,
)
from homelake.streaming.sinks import Streams


def _create_streams(spark: SparkSession, lake_dir: str | None) -> Streams:
    root = lake_dir or new_scratch_path(spark, "lake")
    return Streams(f"{root}/silver", f"{root}/gold")


def stream_pages_to_silver(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load certificates from incoming pages into silver."""
    return load_arriving_pages(
        CERT_PAGES.stream(spark, data_dir), _create_streams(spark, lake_dir)
    ).wait()


def stream_cert_dedup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load certificates from incoming pages, deduplicating across batches."""
    return load_distinct_certs(
        CERT_PAGES.stream(spark, data_dir), _create_streams(spark, lake_dir)
    ).wait()


def stream_class_counts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update the energy class distribution per department and quarter from the certificate feed."""
    return track_class_counts(
        CERT_RECORDS.stream(spark, data_dir), _create_streams(spark, lake_dir)
    ).wait()


def stream_arrival_monitor(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report daily volume, rejected rows and late-arriving sales for the sales feed."""
    return monitor_arrivals(
        DEED_RECORDS.stream(spark, data_dir), _create_streams(spark, lake_dir)
    ).wait()


def stream_gold_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh gold from the sales and certificate feeds."""
    sales = DEED_RECORDS.stream(spark, data_dir)
    certs = CERT_RECORDS.stream(spark, data_dir)
    return keep_gold_current(sales, certs, _create_streams(spark, lake_dir)).wait()
