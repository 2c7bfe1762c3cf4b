"""Publish, incrementally refresh and export the gold table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from homelake.functions.ratings import is_rated
from homelake.operators.frames import create_local_df
from homelake.plans.gold.indicators import CELL_KEYS, GOLD_SCHEMA, market_indicators
from homelake.plans.gold.legacy import LEGACY_FILE, read_legacy_gold
from homelake.plans.silver.national import (
    append_new_rows,
    get_national_tables,
    read_cells,
)
from homelake.session import materialize, run_concurrently
from homelake.sources.staging import staged_change
from homelake.sources.storage import Folder, escape_glob
from homelake.sources.tables import (
    NotAnOutputFolderError,
    Table,
    check_safe_to_overwrite,
    overwrite_tables,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldStore:
    """Stores gold twice: partitioned by cell (department, quarter) for updates, and as one file for full reads."""

    spark: SparkSession
    gold_dir: str

    @property
    def partitioned(self) -> Table:
        return Table(
            self.spark,
            f"{self.gold_dir}/market_indicators",
            GOLD_SCHEMA,
            CELL_KEYS,
            summary=True,
        )

    @property
    def complete(self) -> Table:
        return Table(
            self.spark,
            f"{self.gold_dir}/market_indicators_complete",
            GOLD_SCHEMA,
            summary=True,
        )

    def read(self) -> DataFrame:
        """Read the published rows, falling back to a legacy pandas file if the table does not exist."""
        self.complete.recover()
        if not self.complete.folder.exists():
            for folder in (self.partitioned.folder, Folder(self.spark, self.gold_dir)):
                if folder.has(LEGACY_FILE):
                    return read_legacy_gold(self.spark, folder.path)
        return self.complete.read()

    def publish(self, sales: DataFrame, certs: DataFrame) -> DataFrame:
        """Rebuild both copies from cleaned sales and certificates, and return the stored rows."""
        return self.replace(market_indicators(sales, certs))

    def replace(self, gold: DataFrame) -> DataFrame:
        """Overwrite both copies with ``gold``. If either write fails, both are left unchanged."""
        overwrite_tables([self.partitioned, self.complete], gold)
        return self.complete.read()

    def recompute(self, cells: list[Row], sales: DataFrame, certs: DataFrame) -> None:
        """Recompute the given cells from all of their ``sales`` and ``certs``, leaving other cells unchanged.

        An exact median cannot be updated from new rows alone. Recomputing entire cells also makes the operation
        idempotent, including when it is rerun after an interruption.
        """
        if cells:
            recomputed = market_indicators(sales, certs)
            self.partitioned.rewrite_partitions(cells, recomputed)
            self.complete.overwrite(
                self.partitioned.read(without=cells).unionByName(recomputed)
            )
        log.info("Recomputed gold for %d cells", len(cells))

    def refresh(
        self, new_sales: DataFrame, new_certs: DataFrame, silver_dir: str
    ) -> DataFrame:
        """Append newly cleaned rows to the silver tables that gold was built from, and recompute the affected cells.

        Rows already in silver are skipped. Returns the stored gold rows with the ``action`` taken on each:
        ``inserted``, ``updated`` or ``kept``.
        """
        sales, certs = get_national_tables(self.spark, silver_dir)
        sales.recover()
        if not sales.folder.exists() and not self.read().isEmpty():
            raise NotAnOutputFolderError(
                f"Will not refresh {self.gold_dir}: its earlier sales are not in {silver_dir}"
            )
        sales_batch = materialize(new_sales)
        certs_batch = materialize(new_certs)
        silver_writes = [
            lambda: append_new_rows(sales, sales_batch, "row_id"),
            lambda: append_new_rows(certs, certs_batch, "record_id"),
        ]
        run_concurrently(self.spark, silver_writes)
        affected = get_affected_cells(sales_batch, certs_batch)
        cells = affected.collect()
        self.recompute(cells, read_cells(sales, cells), read_cells(certs, cells))
        action = (
            when(isnull("n_new_sales"), "kept")
            .when(col("n_new_sales") == col("n_sales"), "inserted")
            .otherwise("updated")
        )
        gold = self.read()
        with_new_counts = gold.join(
            create_local_df(self.spark, cells, affected.schema), list(CELL_KEYS), "left"
        )
        return with_new_counts.select(*gold.columns, action.alias("action"))


def get_affected_cells(new_sales: DataFrame, new_certs: DataFrame) -> DataFrame:
    """Return the cells affected by the new rows, each with its ``n_new_sales``."""
    new_rows = new_sales.selectExpr(*CELL_KEYS, "1 AS sales").union(
        new_certs.where(is_rated()).selectExpr(*CELL_KEYS, "0")
    )
    return new_rows.groupBy(*CELL_KEYS).agg(F.sum("sales").alias("n_new_sales"))


def export_csv(gold: DataFrame, gold_dir: str) -> DataFrame:
    """Overwrite the CSV export in ``gold_dir`` with the sorted rows, and return them read back from the export."""
    spark = gold.sparkSession
    export_folder = Folder(spark, gold_dir) / "market_indicators_csv"
    check_safe_to_overwrite(export_folder)
    csv_options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    with staged_change(export_folder) as change:
        gold.orderBy(*CELL_KEYS).write.csv(change.new.path, **csv_options)
        change.retire.append("")
    return spark.read.csv(
        escape_glob(export_folder.path),
        schema=gold.schema,
        multiLine=True,
        **csv_options,
    )
