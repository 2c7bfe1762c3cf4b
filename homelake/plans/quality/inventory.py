"""Reports on the lake's files. Listings come from the object store's inventory or from ``list_files``."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    instr,
    left,
    length,
    lit,
    map_values,
    max_by,
    min_by,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    substr,
    substring_index,
    when,
)

from homelake.domain import STUDY_DEPTS, STUDY_YEARS
from homelake.functions.dates import utc_date
from homelake.operators.frames import create_local_df, scalar_aggregate, unpivot_row
from homelake.plans.silver.layout import RAW_CERT_ALIASES, RAW_SALE_ALIASES
from homelake.session import materialize
from homelake.sources.footers import (
    list_data_files,
    parse_partition_values,
    read_footers,
)
from homelake.sources.storage import Folder

log = logging.getLogger(__name__)


def compute_folder_sizes(objects: DataFrame, max_depth: int = 3) -> DataFrame:
    """Compute the object count, total bytes and last modification time per bucket, folder and subfolder."""
    n_segments = size(split("object_path", "/", max_depth))
    return (
        objects.withColumn("depth", explode(sequence(lit(1), n_segments)))
        .groupBy(
            "depth", expr("substring_index(object_path, '/', depth) AS path_prefix")
        )
        .agg(
            count("*").alias("n_files"),
            F.sum("size_bytes").alias("n_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def build_expected_prefixes(
    depts: Sequence[str] = STUDY_DEPTS,
    years: Sequence[int] = STUDY_YEARS,
    sales_dept_key: str = RAW_SALE_ALIASES["dept"][0],
    certs_dept_key: str = RAW_CERT_ALIASES["dept"][0],
) -> list[str]:
    """Return the expected prefixes for ``depts`` and ``years``; the keys are silver's department partition columns."""
    return [
        *(
            f"{layer}/{dataset}/"
            for layer in ("bronze", "silver")
            for dataset in ("dpe", "dvf")
        ),
        *(f"bronze/dvf/{year}/" for year in years),
        *(f"bronze/dpe/{dept}/" for dept in depts),
        *(f"silver/dpe/{certs_dept_key}={dept}/" for dept in depts),
        *(f"silver/dvf/{sales_dept_key}={dept}/" for dept in depts),
        "gold/market_indicators/",
    ]


def check_layout(objects: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Report each of ``prefixes`` as ``present`` or ``missing``, with its object count."""
    counts = objects.agg(
        *(
            count_if(col("object_path").startswith(prefix)).alias(f"n_{i}")
            for i, prefix in enumerate(prefixes)
        )
    )
    per_prefix = {
        prefix: {"n_objects": col(f"n_{i}")} for i, prefix in enumerate(prefixes)
    }
    status = when(col("n_objects") > 0, "present").otherwise("missing")
    return counts.select(unpivot_row("expected_prefix", per_prefix)).withColumn(
        "status", status
    )


def discover_departments(
    objects: DataFrame, dept_key: str = RAW_CERT_ALIASES["dept"][0]
) -> DataFrame:
    """List the departments that have silver certificate files, with a file count and a sample path for each."""
    path = col("object_path")
    marker = f"/{dept_key}="
    after_marker = substr(path, instr(path, marker) + len(marker))
    return (
        objects.filter(
            path.startswith("silver/dpe/")
            & path.endswith(".parquet")
            & path.contains(marker)
        )
        .groupBy(regexp_extract(after_marker, "^[^/=]*", 0).alias("dept"))
        .agg(count("*").alias("n_files"), F.min(path).alias("sample_path"))
    )


def inspect_files(table: Folder) -> DataFrame:
    """Report file and row counts per department partition, plus the first file's path, row count and columns."""
    footers = read_footers(table, list_data_files(table))
    return footers.groupBy(
        get(map_values(parse_partition_values("folder")), 0).alias("dept")
    ).agg(
        count("*").alias("n_files"),
        F.sum("n_rows").alias("n_rows"),
        F.min("object_path").alias("sample_path"),
        min_by("n_rows", "object_path").alias("n_sample_rows"),
        min_by("fields.name", "object_path").alias("sample_columns"),
    )


def audit_schema(table: Folder, expected_columns: Sequence[str]) -> DataFrame:
    """Compare the data and partition columns of the files in ``table`` with ``expected_columns``.

    A column's ``status`` is ``unexpected``, ``missing``, ``partial`` (in some files only) or ``complete``.
    ``n_rows`` counts the rows of the files that contain it, and ``data_types`` lists its types across those files.
    Only footers are read. Unreadable files are logged and skipped.
    """
    footers = materialize(read_footers(table, list_data_files(table)))
    n_unreadable, sample_path = (
        footers.filter("error IS NOT NULL")
        .agg(count("*"), F.min("object_path"))
        .first()
    )
    if n_unreadable:
        log.warning(
            "%d files of %s are unreadable, such as %s",
            n_unreadable,
            table.path,
            sample_path,
        )

    readable = footers.filter("error IS NULL")
    name = col("column_name")
    actual = readable.withColumn(
        "column_name", explode(array_union("fields.name", "folder_columns"))
    ).select(
        name,
        "n_rows",
        array_contains("folder_columns", name).alias("is_partition"),
        get(F.filter("fields", lambda field: field["name"] == name), 0)[
            "data_type"
        ].alias("data_type"),
    )
    expected = create_local_df(
        table.spark,
        [(column, 0, False, None) for column in expected_columns],
        actual.schema.toNullable(),
    )
    columns = (
        actual.union(expected)
        .groupBy(name)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            bool_or("is_partition").alias("is_partition"),
            sort_array(collect_set("data_type")).alias("data_types"),
        )
    )
    status = (
        when(~name.isin(list(expected_columns)), "unexpected")
        .when(col("n_rows") == 0, "missing")
        .when(col("n_rows") < scalar_aggregate(readable, F.sum("n_rows")), "partial")
        .otherwise("complete")
    )
    return columns.select(
        name, status.alias("status"), "n_rows", "is_partition", "data_types"
    )


def find_stale_files(objects: DataFrame) -> DataFrame:
    """Find silver and gold folders with data files from multiple days, where readers may double-count rows.

    Files modified before a folder's latest modification date are stale. They are reported, not deleted.
    """
    path = col("object_path")
    folder = left(path, length(path) - length(substring_index(path, "/", -1)))
    per_day = (
        objects.filter(
            (path.startswith("silver/") | path.startswith("gold/"))
            & path.endswith(".parquet")
        )
        .groupBy(folder.alias("folder"), utc_date("modified_at").alias("day"))
        .agg(count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    )
    return (
        per_day.groupBy("folder")
        .agg(
            F.sum("files").alias("n_files"),
            count("*").alias("n_days"),
            F.max("day").alias("last_day"),
            (F.sum("files") - max_by("files", "day")).alias("n_stale"),
            (F.sum("bytes") - max_by("bytes", "day")).alias("stale_bytes"),
        )
        .filter("n_days > 1")
    )
