"""Load the silver sales table from yearly files, restate a year, and quarantine rejected rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct, when

from homelake.domain import STUDY_DEPTS, STUDY_YEARS
from homelake.functions.numbers import sum_or_zero
from homelake.operators.frames import column_names, create_local_df
from homelake.plans.bronze.sales import UPLOAD_SCHEMA, filter_upload_lines
from homelake.plans.silver.cleaning import SALE_SCHEMA, parse_sales, rejection_reason
from homelake.plans.silver.layout import SALES_FOLDER, SILVER_PARTITIONS
from homelake.session import cached, materialize, run_concurrently
from homelake.sources.sales_text import read_sales_rows
from homelake.sources.tables import NotAnOutputFolderError, Table

log = logging.getLogger(__name__)

Publication = Literal["oldest", "newest"]
_QUARANTINED_FIELDS = (
    "valeur_fonciere",
    "surface_reelle_bati",
    "date_mutation",
    "code_departement",
)


def get_sales_table(spark: SparkSession, silver_dir: str) -> Table:
    """Return the silver sales table for file loads. Each row records its source file and line number."""
    schema = f"file_id bigint, line_no bigint, {SALE_SCHEMA}"
    return Table(spark, f"{silver_dir}/{SALES_FOLDER}", schema, SILVER_PARTITIONS)


def get_rejected_lines_table(spark: SparkSession, silver_dir: str) -> Table:
    """Return the table of lines rejected by the last load, with their rejection reasons."""
    return Table(
        spark,
        f"{silver_dir}/rejected/lines",
        "file_id bigint, line_no bigint, reason string",
    )


def select_uploads(
    uploads: DataFrame,
    years: Sequence[int] = STUDY_YEARS,
    which: Publication = "oldest",
) -> list[Row]:
    """Select the oldest or newest upload, if any, for each of ``years``. Landing keys sort by arrival time."""
    agg_fn = {"oldest": min_by, "newest": max_by}[which]
    upload_struct = struct("file_id", "upload_year", "landing_key", "header_line")
    uploads_by_year = uploads.filter(col("upload_year").isin(*years)).groupBy(
        "upload_year"
    )
    return (
        uploads_by_year.agg(
            agg_fn(upload_struct, struct("landing_key", "file_id")).alias("pick")
        )
        .select("pick.*")
        .collect()
    )


def validate_lines(
    uploads: list[Row], lines: DataFrame, depts: Sequence[str]
) -> DataFrame:
    """Parse and validate the lines of ``uploads`` for ``depts``, setting ``reason`` on rejected lines.

    A line with too many fields may have shifted columns, so it is rejected regardless of its department value.
    """
    files = create_local_df(lines.sparkSession, uploads, UPLOAD_SCHEMA)
    raw_rows = read_sales_rows(files, filter_upload_lines(uploads, lines))
    has_extra_fields = col("shape") == "long"
    parsed = parse_sales(
        raw_rows.filter(has_extra_fields | col("code_departement").isin(*depts))
    )
    reason = when(has_extra_fields, "too_many_fields").otherwise(rejection_reason())
    return parsed.select(
        "file_id", "line_no", reason.alias("reason"), *column_names(SALE_SCHEMA)
    )


def load_sales(
    uploads: list[Row],
    lines: DataFrame,
    silver_dir: str,
    depts: Sequence[str] = STUDY_DEPTS,
) -> Table:
    """Rebuild silver sales from the selected ``uploads``. Skip the write if there are no valid lines."""
    spark = lines.sparkSession
    table = get_sales_table(spark, silver_dir)
    rejected_table = get_rejected_lines_table(spark, silver_dir)
    log.info("Loading sales from %s", sorted(upload.landing_key for upload in uploads))

    with cached(validate_lines(uploads, lines, depts)) as validated:
        reason_counts = dict(validated.groupBy("reason").count().collect())
        n_loaded = reason_counts.pop(None, 0)
        log.info(
            "Sales lines: %d loaded, %d rejected %s",
            n_loaded,
            sum(reason_counts.values()),
            reason_counts,
        )
        if n_loaded == 0:
            log.warning(
                "No sale survived cleaning; nothing is written to %s", table.path
            )
        else:
            valid_rows = validated.filter("reason IS NULL")
            rejected_rows = validated.filter("reason IS NOT NULL")
            run_concurrently(
                spark,
                [
                    lambda: table.overwrite(valid_rows),
                    lambda: rejected_table.overwrite(rejected_rows),
                ],
            )
    return table


def restate_sales(
    table: Table,
    replacements: list[Row],
    uploads: DataFrame,
    lines: DataFrame,
    depts: Sequence[str] = STUDY_DEPTS,
) -> DataFrame:
    """Load ``replacements`` into the table and delete rows from other uploads of the same years.

    A yearly file also contains sales from other years, so rows are replaced by source file rather than by partition.
    Only affected partitions are rewritten. Returns the row count and total value per partition, before and after.
    """
    table.recover()
    summary_before = materialize(_summarize_partitions(table.read()))

    replacement_ids = [upload.file_id for upload in replacements]
    same_year_uploads = uploads.filter(
        col("upload_year").isin([upload.upload_year for upload in replacements])
    )
    superseded = same_year_uploads.filter(~col("file_id").isin(replacement_ids)).select(
        "file_id", lit(True).alias("goes")
    )
    file_partitions = summary_before.join(superseded, "file_id", "left").collect()
    if any(row.file_id is None for row in file_partitions):
        raise NotAnOutputFolderError(
            f"Will not restate {table.path}: it was not loaded from sales files"
        )
    superseded_ids = sorted({row.file_id for row in file_partitions if row.goes})
    new_uploads = [
        upload
        for upload in replacements
        if upload.file_id not in {row.file_id for row in file_partitions}
    ]

    if superseded_ids or new_uploads:
        added = materialize(
            validate_lines(new_uploads, lines, depts)
            .filter("reason IS NULL")
            .drop("reason")
        )
        removed = summary_before.filter(col("file_id").isin(superseded_ids))
        affected_partitions = (
            added.select(*SILVER_PARTITIONS)
            .union(removed.select(*SILVER_PARTITIONS))
            .distinct()
            .collect()
        )
        unchanged_rows = table.read_partitions(affected_partitions).filter(
            ~col("file_id").isin(superseded_ids)
        )
        table.rewrite_partitions(affected_partitions, unchanged_rows.unionByName(added))
        log.info(
            "Replaced the rows of files %s in %d partitions",
            superseded_ids,
            len(affected_partitions),
        )

    def add_metric_suffix(summary: DataFrame, suffix: str) -> DataFrame:
        return summary.selectExpr(
            "dept", "quarter", f"n_rows AS n_{suffix}", f"value AS value_{suffix}"
        )

    combined = add_metric_suffix(summary_before, "before").unionByName(
        add_metric_suffix(_summarize_partitions(table.read()), "after"),
        allowMissingColumns=True,
    )
    metric_cols = ("n_before", "n_after", "value_before", "value_after")
    return combined.groupBy("dept", "quarter").agg(
        *(sum_or_zero(name).alias(name) for name in metric_cols)
    )


def _summarize_partitions(sales: DataFrame) -> DataFrame:
    return sales.groupBy("file_id", *SILVER_PARTITIONS).agg(
        count("*").alias("n_rows"), F.sum("sale_value").alias("value")
    )


def quarantine_sales(raw: DataFrame, silver_dir: str) -> Table:
    """Quarantine invalid register rows with their raw values, partitioned by rejection reason, for manual repair."""
    fields_ddl = ", ".join(f"{name} string" for name in _QUARANTINED_FIELDS)
    schema = f"row_id bigint, reason string, {fields_ddl}"
    table = Table(raw.sparkSession, f"{silver_dir}/rejected/sales", schema, ("reason",))
    table.overwrite(
        parse_sales(raw)
        .withColumn("reason", rejection_reason())
        .filter("reason IS NOT NULL")
    )
    log.info(
        "Quarantined sales by reason: %s",
        dict(table.read().groupBy("reason").count().collect()),
    )
    return table
