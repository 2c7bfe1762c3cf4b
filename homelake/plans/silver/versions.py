"""Maintain the current version of each certificate through batch upserts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from homelake.operators.joins import join_lookup, anti_join_lookup
from homelake.plans.silver.cleaning import CERT_SCHEMA
from homelake.plans.silver.layout import SILVER_PARTITIONS
from homelake.session import materialize
from homelake.sources.tables import Table

log = logging.getLogger(__name__)

_BATCH_COLUMNS = ("first_batch", "last_batch")


def get_current_certs_table(spark: SparkSession, silver_dir: str) -> Table:
    """Return the current certificate table: one row per ``cert_id``, with the first and last batch it appeared in."""
    schema = f"""{CERT_SCHEMA}, heated_area double, record_id bigint, updated_at timestamp,
        first_batch bigint, last_batch bigint"""
    return Table(spark, f"{silver_dir}/current_certs", schema, SILVER_PARTITIONS)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each certificate by ``updated_at``, breaking ties by highest ``record_id``.

    Uses an aggregation rather than a window so that heavily duplicated certificates are reduced before the shuffle.
    """
    payload_cols = [
        name for name in versions.columns if name not in ("cert_id", *_BATCH_COLUMNS)
    ]
    return (
        versions.groupBy("cert_id")
        .agg(
            max_by(struct(*payload_cols), struct("updated_at", "record_id")).alias(
                "latest"
            ),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
        .select("cert_id", "latest.*", *_BATCH_COLUMNS)
    )


def merge_certs(table: Table, certs: DataFrame, batch_no: int) -> None:
    """Upsert cleaned register rows into the table by ``cert_id``. The caller must supply increasing batch numbers.

    Only certificates in the batch are compared, and only partitions that contain or receive one are rewritten, once
    each. The merge is idempotent, even when retried after an interruption.
    """
    table.recover()
    incoming = certs.filter("cert_id IS NOT NULL").withColumns(
        dict.fromkeys(_BATCH_COLUMNS, lit(batch_no).cast("bigint"))
    )
    batch = get_latest_versions(incoming.select(*table.columns))
    existing_rows = table.read()
    if existing_rows.isEmpty():
        table.overwrite(batch)
        return

    batch = materialize(batch)
    matched_rows = materialize(
        join_lookup(existing_rows, batch.select("cert_id"), ["cert_id"], "left_semi")
    )
    merged_rows = materialize(get_latest_versions(matched_rows.unionByName(batch)))
    affected_partitions = (
        merged_rows.select(*table.partition_by)
        .union(matched_rows.select(*table.partition_by))
        .distinct()
        .collect()
    )
    unchanged_rows = anti_join_lookup(
        table.read_partitions(affected_partitions), matched_rows, ["cert_id"]
    )
    table.rewrite_partitions(
        affected_partitions, unchanged_rows.unionByName(merged_rows)
    )
    log.info(
        "Merged certificate batch %d into %d partitions",
        batch_no,
        len(affected_partitions),
    )


def with_merge_action(certs: DataFrame, batch_no: int) -> DataFrame:
    """Replace the batch columns with the latest batch's merge action: ``inserted``, ``updated`` or ``kept``."""
    action = (
        when(col("first_batch") == batch_no, "inserted")
        .when(col("last_batch") == batch_no, "updated")
        .otherwise("kept")
    )
    return certs.withColumn("action", action).drop(*_BATCH_COLUMNS)
