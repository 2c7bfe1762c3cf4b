"""National silver tables, built from the sales and certificate registers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from homelake.operators.joins import join_lookup, anti_join_lookup
from homelake.plans.silver.cleaning import clean_cert_register, clean_sales
from homelake.plans.silver.layout import (
    CERTS_FOLDER,
    REGISTER_CERT_SCHEMA,
    REGISTER_SALE_SCHEMA,
    SALES_FOLDER,
    SILVER_PARTITIONS,
)
from homelake.session import materialize, run_concurrently
from homelake.sources.compaction import TARGET_FILE_BYTES, compact
from homelake.sources.registers import CERT_RECORDS, DEED_RECORDS
from homelake.sources.tables import Table


def get_national_tables(spark: SparkSession, silver_dir: str) -> tuple[Table, Table]:
    """Return the national sales and certificate tables. Rows keep their source IDs from the registers."""
    return (
        Table(
            spark,
            f"{silver_dir}/{SALES_FOLDER}",
            REGISTER_SALE_SCHEMA,
            SILVER_PARTITIONS,
        ),
        Table(
            spark,
            f"{silver_dir}/{CERTS_FOLDER}",
            REGISTER_CERT_SCHEMA,
            SILVER_PARTITIONS,
        ),
    )


def read_arrivals(
    spark: SparkSession, data_dir: str, predicate: Callable[[Column], Column]
) -> tuple[DataFrame, DataFrame]:
    """Return cleaned sales and certificates whose arrival time matches ``predicate``, which is pushed down to the scans."""
    sales = DEED_RECORDS.read(spark, data_dir).filter(predicate(col("loaded_at")))
    certs = CERT_RECORDS.read(spark, data_dir).filter(predicate(col("updated_at")))
    return clean_sales(sales), clean_cert_register(certs)


def read_cells(table: Table, cells: list[Row]) -> DataFrame:
    """Read only the partitions for the given (department, quarter) pairs."""
    return table.read_partitions(
        [Row(dept=c.dept, year=int(c.quarter[:4]), quarter=c.quarter) for c in cells]
    )


def append_new_rows(table: Table, df: DataFrame, id_col: str) -> None:
    """Idempotently append ``df``, skipping rows whose ``id_col`` value already exists in the target partitions."""
    table.recover()
    existing_ids = read_cells(
        table, df.select("dept", "quarter").distinct().collect()
    ).select(id_col)
    matched_ids = join_lookup(
        existing_ids, materialize(df.select(id_col).distinct()), [id_col], "left_semi"
    )
    new_rows = anti_join_lookup(df, materialize(matched_ids.distinct()), [id_col])
    if not new_rows.isEmpty():
        table.append(new_rows)


def compact_silver(
    spark: SparkSession, silver_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact both tables, regardless of which job or stream wrote them, and return file statistics per partition."""

    def compact_table(dataset: str, table: Table) -> DataFrame:
        return compact(table.folder, target_bytes).select(
            lit(dataset).alias("dataset"), "*"
        )

    sales, certs = get_national_tables(spark, silver_dir)
    return DataFrame.union(
        *run_concurrently(
            spark,
            [
                lambda: compact_table("sales", sales),
                lambda: compact_table("certs", certs),
            ],
        )
    )


def load_national(
    raw_sales: DataFrame, raw_certs: DataFrame, silver_dir: str
) -> DataFrame:
    """Rebuild both tables and return the row, file and byte counts per partition."""
    spark = raw_sales.sparkSession
    sales, certs = get_national_tables(spark, silver_dir)

    def rebuild_table(dataset: str, table: Table, df: DataFrame) -> DataFrame:
        table.overwrite(df)
        return table.partition_sizes().select(lit(dataset).alias("dataset"), "*")

    rebuild_jobs = [
        lambda: rebuild_table("sales", sales, clean_sales(raw_sales)),
        lambda: rebuild_table("certs", certs, clean_cert_register(raw_certs)),
    ]
    sale_sizes, cert_sizes = run_concurrently(spark, rebuild_jobs)
    return sale_sizes.unionByName(cert_sizes)
