"""Pipeline stages of the data lake. Each reads the previous layer, so any stage can be run on its own or rerun."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from homelake.domain import STUDY_DEPTS, STUDY_YEARS
from homelake.plans.analyses.suite import run_analyses
from homelake.plans.bronze.certs import land_pages, read_landed_pages
from homelake.plans.bronze.sales import (
    land_sales_files,
    read_landed_lines,
    read_landed_uploads,
)
from homelake.plans.gold import dashboard
from homelake.plans.gold.indicators import CELL_KEYS
from homelake.plans.gold.store import GoldStore, export_csv
from homelake.plans.linking.matching import (
    CERT_COLUMNS,
    SALE_COLUMNS,
    match_certificates,
)
from homelake.plans.models import hedonic
from homelake.plans.quality.inventory import (
    check_layout,
    build_expected_prefixes,
    compute_folder_sizes,
)
from homelake.plans.quality.published import check_scope
from homelake.plans.silver.certs import load_certs
from homelake.plans.silver.layout import (
    detect_dept_partition_keys,
    read_silver_certs,
    read_silver_sales,
)
from homelake.plans.silver.sales import (
    Publication,
    load_sales,
    select_uploads,
    restate_sales,
    get_sales_table,
)
from homelake.session import run_concurrently
from homelake.sources.files import list_files
from homelake.sources.tables import Table, write_result

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Lake:
    """The paths of the three layers, and the departments and years they are expected to cover."""

    spark: SparkSession
    bronze: str
    silver: str
    gold: str
    depts: Sequence[str] = STUDY_DEPTS
    years: Sequence[int] = STUDY_YEARS

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        depts: Sequence[str] = STUDY_DEPTS,
        years: Sequence[int] = STUDY_YEARS,
    ) -> Lake:
        """Create a lake whose layers are subdirectories of ``root``."""
        return cls(
            spark, f"{root}/bronze", f"{root}/silver", f"{root}/gold", depts, years
        )

    @property
    def store(self) -> GoldStore:
        return GoldStore(self.spark, self.gold)

    def sales(self, required: Sequence[str] = ()) -> DataFrame:
        return read_silver_sales(self.spark, self.silver, required)

    def certs(self, required: Sequence[str] = ()) -> DataFrame:
        return read_silver_certs(self.spark, self.silver, required)

    def objects(self) -> DataFrame:
        """List all files in the lake, with each path prefixed by its layer name."""

        def list_layer_files(layer: str) -> DataFrame:
            files = list_files(self.spark, getattr(self, layer))
            return files.withColumn(
                "object_path", concat(lit(f"{layer}/"), "object_path")
            )

        return reduce(
            DataFrame.union,
            run_concurrently(
                self.spark, [partial(list_layer_files, layer) for layer in LAYERS]
            ),
        )

    def load_sales(self, publication: Publication = "oldest") -> Table:
        """Rebuild silver sales from one landed file per year. The other files are not read."""
        uploads = select_uploads(
            read_landed_uploads(self.spark, self.bronze, self.years),
            self.years,
            publication,
        )
        return load_sales(
            uploads,
            read_landed_lines(self.spark, self.bronze, uploads),
            self.silver,
            self.depts,
        )

    def restate_sales(self) -> DataFrame:
        """Restate silver sales from the latest landed file of each year, and return the changes per partition."""
        uploads = read_landed_uploads(self.spark, self.bronze, self.years)
        latest_uploads = select_uploads(uploads, self.years, "newest")
        lines = read_landed_lines(self.spark, self.bronze, latest_uploads)
        return restate_sales(
            get_sales_table(self.spark, self.silver),
            latest_uploads,
            uploads,
            lines,
            self.depts,
        )

    def load_certs(self) -> Table:
        """Rebuild silver certificates from the landed pages."""
        return load_certs(
            read_landed_pages(self.spark, self.bronze, self.depts),
            self.silver,
            self.depts,
        )

    def publish_gold(self) -> DataFrame:
        """Rebuild gold from silver and return the stored table. Gold is left unchanged if silver has no sales."""
        readers = [
            lambda: self.sales([*CELL_KEYS, "price_m2"]),
            lambda: self.certs([*CELL_KEYS, "energy_class"]),
        ]
        sales, certs = run_concurrently(self.spark, readers)
        if sales.isEmpty():
            log.warning(
                "There are no sales in %s; nothing is written to %s",
                self.silver,
                self.gold,
            )
            return self.store.read()
        return self.store.publish(sales, certs)

    def publish_models(self) -> DataFrame:
        """Fit the hedonic models on silver, write them to gold, and return their factors by model, group and term.

        Matching requires each certificate's heated area and version, which are only available in the register.
        """
        sales = self.sales([*SALE_COLUMNS, *CELL_KEYS, "price_m2"])
        certs = self.certs(CERT_COLUMNS)
        has_sales = not sales.isEmpty()
        if not has_sales:
            log.warning(
                "There are no sales in %s; models that are stored in %s stay",
                self.silver,
                self.gold,
            )
        return hedonic.publish(
            match_certificates(sales, certs), self.gold, replace=has_sales
        )

    def analyse(self) -> DataFrame:
        """Run the nine analyses, write the results to gold's ``analyses`` folder, and return their status."""
        return run_analyses(self.sales(), self.certs(), self.store.read(), self.gold)

    def publish_dashboard(self) -> DataFrame:
        """Write the dashboard tables and the CSV export to the gold layer, and return the KPIs."""
        gold = self.store.read()
        export_csv(gold, self.gold)
        write_result(
            dashboard.average_class_mix(gold), f"{self.gold}/dashboard/class_mix"
        )
        write_result(
            dashboard.select_dashboard_columns(gold),
            f"{self.gold}/dashboard/price_series",
        )
        return write_result(
            dashboard.compute_kpis(gold), f"{self.gold}/dashboard/kpis"
        ).read()

    def check(self) -> list[str]:
        """Log the size of each layer, and return any issues with the folder layout or gold's department coverage."""
        objects = self.objects()
        prefixes = build_expected_prefixes(
            self.depts,
            self.years,
            *detect_dept_partition_keys(self.spark, self.silver).values(),
        )
        sizes, layout, scope = run_concurrently(
            self.spark,
            [
                lambda: compute_folder_sizes(objects, max_depth=2).collect(),
                lambda: check_layout(objects, prefixes).collect(),
                lambda: check_scope(self.store.read(), self.depts).collect(),
            ],
        )
        for size in sorted(sizes, key=lambda row: row.path_prefix):
            log.info(
                "%s: %d files, %d bytes", size.path_prefix, size.n_files, size.n_bytes
            )
        return [
            *(
                f"Folder {row.expected_prefix} is missing"
                for row in layout
                if row.status == "missing"
            ),
            *(
                f"Department {row.dept} is {row.status} in gold"
                for row in sorted(scope)
                if row.status != "ok"
            ),
        ]

    def run(self, files: DataFrame, lines: DataFrame, pages: DataFrame) -> list[str]:
        """Process raw sales files and certificate pages through all layers, and return any issues found.

        Landing skips existing data and each later stage rebuilds its tables, so a run interrupted at any point
        can simply be restarted.
        """

        def ingest_sales() -> list[str]:
            failed = (
                land_sales_files(files, lines, self.bronze)
                .filter("status = 'failed'")
                .collect()
            )
            self.load_sales()
            return [f"File {row.landing_key} was not landed" for row in failed]

        def ingest_certs() -> list[str]:
            n_failed = land_pages(pages, self.bronze)
            self.load_certs()
            return [f"{n_failed} pages were not landed"] if n_failed else []

        sales_issues, cert_issues = run_concurrently(
            self.spark, [ingest_sales, ingest_certs]
        )
        self.publish_gold()
        return [*sales_issues, *cert_issues, *self.check()]
