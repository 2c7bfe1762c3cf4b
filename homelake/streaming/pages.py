"""Streaming ingestion of certificate pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from homelake.domain import STUDY_DEPTS
from homelake.plans.silver.certs import (
    get_certs_table,
    clean_page_records,
    get_invalid_pages_table,
    parse_dept_pages,
)
from homelake.plans.silver.cleaning import CERT_SCHEMA
from homelake.session import cached
from homelake.sources.tables import Table
from homelake.streaming.sinks import StreamHandle, Streams, state_on_disk


def load_arriving_pages(
    pages: DataFrame, streams: Streams, depts: Sequence[str] = STUDY_DEPTS
) -> StreamHandle:
    """Append the certificates from each new page to silver, and quarantine malformed or incomplete pages."""
    spark = pages.sparkSession
    table = get_certs_table(spark, streams.silver_dir)
    quarantine_table = get_invalid_pages_table(spark, streams.silver_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as parsed_pages:
            streams.append(table, clean_page_records(parsed_pages, depts), batch_id)
            streams.append(
                quarantine_table, parsed_pages.filter("status != 'complete'"), batch_id
            )

    return StreamHandle(
        streams.start(parse_dept_pages(pages, depts), write_batch, "page_certs"), table
    )


def load_distinct_certs(
    pages: DataFrame, streams: Streams, depts: Sequence[str] = STUDY_DEPTS
) -> StreamHandle:
    """Deduplicate certificates with a non-null ID across batches and append them to ``distinct_certs``.

    A page can be redelivered after any delay, so there is no watermark and the state grows with the number of
    distinct certificates. State is partitioned by record across the executors and stored on disk.
    """
    spark = pages.sparkSession
    table = Table(spark, f"{streams.silver_dir}/distinct_certs", CERT_SCHEMA)
    certs = clean_page_records(parse_dept_pages(pages, depts), depts)
    distinct_certs = (
        certs.filter("cert_id IS NOT NULL").select(*table.columns).dropDuplicates()
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Force evaluation so the state store is updated even when the write is skipped for a replayed batch.
            batch_df.count()
            streams.append(table, batch_df, batch_id)

    with state_on_disk(spark):
        return StreamHandle(
            streams.start(distinct_certs, write_batch, "distinct_certs"), table
        )
