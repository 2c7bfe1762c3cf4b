"""Storage layout of the silver tables, and readers that work regardless of which job or tool wrote them.

Silver layers written with pandas usually keep the raw French column names, whose spellings have drifted over time.
The readers resolve each file's columns from its schema and partition path. This lets gold and the analyses run on
such a lake without a reload, and prevents a missing column from being mistaken for an all-null one.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from homelake.domain import CERT_FIELDS, CLASS_FIELD_SPELLINGS, SALES_HEADERS
from homelake.functions.dates import parse_day_first, utc_date
from homelake.functions.text import build_commune_code
from homelake.operators.frames import create_local_df, require_columns
from homelake.plans.silver.cleaning import CERT_SCHEMA, SALE_SCHEMA
from homelake.sources.footers import read_by_layout
from homelake.sources.staging import recover
from homelake.sources.storage import Folder

SALES_FOLDER = "dvf"
CERTS_FOLDER = "dpe"
SILVER_PARTITIONS = ("dept", "year", "quarter")

# Rows loaded from the registers keep their source IDs.
REGISTER_SALE_SCHEMA = f"row_id bigint, {SALE_SCHEMA}"
REGISTER_CERT_SCHEMA = (
    f"record_id bigint, {CERT_SCHEMA}, heated_area double, updated_at timestamp"
)

# Raw aliases for each column, most common first.
RAW_SALE_ALIASES = {
    "sale_date": ("date_mutation", "Date mutation"),
    "sale_value": ("Valeur fonciere",),
    "floor_area": ("Surface reelle bati",),
    "price_m2": ("prix_m2",),
    "commune": ("Code commune",),
    "property_type": ("Type local",),
    "dept": ("code_departement", "Code departement"),
    "year": ("annee",),
    "quarter": ("trimestre",),
}
RAW_CERT_ALIASES = {
    **{name: (field,) for field, name in CERT_FIELDS.items()},
    "energy_class": CLASS_FIELD_SPELLINGS,
    "heated_area": ("surface_thermique_lot",),
    "year": ("annee",),
    "quarter": ("trimestre",),
}

# Expected columns for tables that use the raw names.
RAW_COLUMNS = {
    SALES_FOLDER: (
        *SALES_HEADERS.values(),
        "prix_m2",
        "date_mutation",
        "code_departement",
        "annee",
        "trimestre",
    ),
    CERTS_FOLDER: (
        *(field for field in CERT_FIELDS if field != "numero_dpe"),
        "annee",
        "trimestre",
    ),
}


def detect_dept_partition_keys(spark: SparkSession, silver_dir: str) -> dict[str, str]:
    """Return each table's department partition key: the first raw alias found, or ``dept`` by default."""
    silver_folder = Folder(spark, silver_dir)

    def detect_key(table: str, aliases: Sequence[str]) -> str:
        partition_keys = {
            entry.name.partition("=")[0] for entry in (silver_folder / table).entries()
        }
        return next((name for name in aliases if name in partition_keys), "dept")

    dept_aliases = {
        SALES_FOLDER: RAW_SALE_ALIASES["dept"],
        CERTS_FOLDER: RAW_CERT_ALIASES["dept"],
    }
    return {
        table: detect_key(table, aliases) for table, aliases in dept_aliases.items()
    }


def read_silver_sales(
    spark: SparkSession, silver_dir: str, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Read silver sales, returning the ``REGISTER_SALE_SCHEMA`` columns present in at least one file.

    Raises ``MissingColumnsError`` if any file lacks one of ``required_cols`` and all of its aliases.
    """
    return _read_silver_table(
        Folder(spark, silver_dir) / SALES_FOLDER,
        REGISTER_SALE_SCHEMA,
        RAW_SALE_ALIASES,
        required_cols,
    )


def read_silver_certs(
    spark: SparkSession, silver_dir: str, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Read silver certificates, as in ``read_silver_sales``. Rows loaded from pages have no heated area or version."""
    return _read_silver_table(
        Folder(spark, silver_dir) / CERTS_FOLDER,
        REGISTER_CERT_SCHEMA,
        RAW_CERT_ALIASES,
        required_cols,
    )


def _read_silver_table(
    folder: Folder,
    schema: str,
    aliases: Mapping[str, Sequence[str]],
    required_cols: Sequence[str],
) -> DataFrame:
    recover(folder)
    empty_df = create_local_df(folder.spark, [], schema)
    normalized_dfs = []
    for first_file, df in read_by_layout(folder).items():
        normalized_dfs.append(_normalize_columns(df, dict(empty_df.dtypes), aliases))
        require_columns(normalized_dfs[-1], required_cols, first_file)
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        normalized_dfs or [empty_df],
    )
    return combined_df.select(
        *(name for name in empty_df.columns if name in combined_df.columns)
    )


def _normalize_columns(
    df: DataFrame, target_types: Mapping[str, str], aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Select and cast the ``target_types`` columns present in ``df``, coalescing each column's aliases in order."""
    source_types = dict(df.dtypes)
    source_cols = {
        name: [
            alias for alias in (name, *aliases.get(name, ())) if alias in source_types
        ]
        for name in target_types
    }

    def convert_column(source_col: str, data_type: str) -> Column:
        if source_col == "Date mutation" and source_types[source_col] == "string":
            return parse_day_first(f"`{source_col}`")
        if source_col == "Code commune" and source_cols["dept"]:
            return build_commune_code(f"`{source_cols['dept'][0]}`", f"`{source_col}`")
        if data_type == "date" and source_types[source_col] == "timestamp":
            return utc_date(source_col)
        return col(source_col).try_cast(data_type)

    candidates = {
        name: [
            convert_column(source_col, target_types[name])
            for source_col in source_cols[name]
        ]
        for name in target_types
    }
    return df.select(
        *(coalesce(*exprs).alias(name) for name, exprs in candidates.items() if exprs)
    )
