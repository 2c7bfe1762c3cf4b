"""Input table definitions. Each table is a Parquet file or directory ``NAME.parquet`` in a shared data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from homelake.operators.frames import column_names, require_columns
from homelake.sources.storage import escape_glob


@dataclass(frozen=True)
class Register:
    """An input table and the columns that the library reads from it."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table and check its required columns. An explicit schema would fill missing ones with nulls."""
        df = spark.read.parquet(f"{escape_glob(data_dir)}/{self.name}.parquet")
        require_columns(df, self.columns, f"table {self.name}")
        return df.select(*self.columns)

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 1000
    ) -> DataFrame:
        """Read the table as a stream that picks up every new file, regardless of its modification time."""
        # A streaming source cannot be a single file, but it can be a glob pattern that matches one.
        pattern = f"{escape_glob(data_dir)}/{{{self.name}.parquet}}"
        reader = spark.readStream.schema(self.schema).options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        return reader.parquet(pattern)


DEED_RECORDS = Register(
    "deed_records",
    """row_id bigint, date_mutation string, valeur_fonciere string, code_departement string,
    code_commune string, parcelle string, type_local string, surface_reelle_bati string, loaded_at timestamp""",
)
DEED_FILES = Register(
    "deed_files",
    "file_id bigint, file_name string, modified_at timestamp, received_at timestamp, header_line string",
)
DEED_LINES = Register("deed_lines", "file_id bigint, line_no bigint, line_text string")
CERT_RECORDS = Register(
    "cert_records",
    """record_id bigint, numero_dpe string, date_etablissement_dpe string, code_insee_commune_actualise string,
    classe_consommation_energie string, classe_estimation_ges string, tr002_type_batiment_description string,
    tv016_departement_code string, surface_thermique_lot double, annee_construction int, updated_at timestamp""",
)
CERT_PAGES = Register(
    "cert_pages", "page_key string, landed_at timestamp, page_body string"
)
LAKE_OBJECTS = Register(
    "lake_objects", "object_path string, size_bytes bigint, modified_at timestamp"
)
