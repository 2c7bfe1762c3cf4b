"""Inspect Parquet footers and read tables whose files come from different writers or have different schemas."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_arrays,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    transform,
    try_url_decode,
)
from pyspark.sql.pandas.types import from_arrow_type

from homelake.sources.files import list_files, map_files, repartition_by_size
from homelake.sources.storage import Folder, escape_glob
from homelake.sources.tables import (
    EXACT_PREFIX,
    PARTITION_PLACEHOLDER,
    restore_partition_values,
)

_FOOTER_SCHEMA = "n_rows bigint, fields array<struct<name: string, data_type: string, is_readable: boolean>>, error string"


class UnreadableFileError(OSError):
    """Raised when a table's data file is corrupt or is not a Parquet file."""


def list_data_files(table: Folder) -> DataFrame:
    """List the ``object_path``, ``size_bytes`` and ``folder`` of the table's data files, skipping hidden paths."""
    files = list_files(table.spark, table.path).where(
        ~col("object_path").rlike("(^|/)[._]")
    )
    return files.selectExpr(
        "object_path",
        "size_bytes",
        r"regexp_extract(object_path, '(?s)^(.*)/', 1) AS folder",
    )


def parse_partition_values(path_col: str) -> Column:
    """Parse the ``column=value`` segments of ``path_col`` into a URL-decoded map, preserving their order."""

    def extract_decoded(group: int) -> Column:
        parts = regexp_extract_all(path_col, lit("([^/=]+)=([^/]*)"), group)
        return transform(
            parts,
            lambda part: coalesce(
                try_url_decode(regexp_replace(part, "[+]", "%2B")), part
            ),
        )

    return map_from_arrays(extract_decoded(1), extract_decoded(2))


def read_footers(table: Folder, files: DataFrame) -> DataFrame:
    """Add ``n_rows`` and ``fields`` (or an ``error``) and ``folder_columns`` to the output of ``list_data_files``."""

    def describe_field(field: pa.Field, is_int96: bool) -> tuple[str, str, bool]:
        if (
            pa.types.is_null(field.type)
            or pa.types.is_timestamp(field.type)
            and field.type.unit == "ns"
        ):
            return field.name, str(field.type), False
        try:
            return (
                field.name,
                from_arrow_type(
                    field.type, prefer_timestamp_ntz=not is_int96
                ).simpleString(),
                True,
            )
        except TypeError:
            return field.name, str(field.type), False

    def read_footer(fs: arrow_fs.FileSystem, path: str) -> tuple:
        try:
            with fs.open_input_file(path) as stream:
                parquet = pq.ParquetFile(stream, coerce_int96_timestamp_unit="us")
                # Spark stores instants as INT96, which Arrow reports as timezone-naive timestamps.
                int96_columns = {
                    column.path
                    for column in parquet.schema
                    if column.physical_type == "INT96"
                }
                fields = [
                    describe_field(field, field.name in int96_columns)
                    for field in parquet.schema_arrow
                ]
                return parquet.metadata.num_rows, fields, None
        except (OSError, pa.ArrowException) as error:
            return 0, [], str(error)

    def read_batch(fs: arrow_fs.FileSystem, batch: list[dict]) -> Iterator[dict]:
        footer_columns = zip(*(read_footer(fs, file["object_path"]) for file in batch))
        input_columns = {name: [file[name] for file in batch] for name in batch[0]}
        yield input_columns | dict(zip(("n_rows", "fields", "error"), footer_columns))

    # The cost of reading a footer does not depend on file size, so weight all files equally.
    repartitioned = repartition_by_size(
        files.withColumnRenamed("size_bytes", "file_bytes").withColumn(
            "size_bytes", lit(0)
        )
    )
    listing = repartitioned.selectExpr(
        "object_path", "file_bytes AS size_bytes", "folder"
    )
    footers = map_files(
        listing,
        table,
        read_batch,
        f"object_path string, size_bytes bigint, folder string, {_FOOTER_SCHEMA}",
    )
    return footers.withColumn(
        "folder_columns", map_keys(parse_partition_values("folder"))
    )


@dataclass(frozen=True)
class Layout:
    """A group of a table's files that share the same partition columns and schema."""

    table: Folder
    paths: list[str]
    folder_columns: list[str]
    types: dict[str, str]

    def scan(self) -> DataFrame:
        """Read all columns that Spark supports. Partition columns are read as strings to preserve leading zeros."""
        types = self.types | dict.fromkeys(self.folder_columns, "string")
        schema = ", ".join(
            f"`{name.replace('`', '``')}` {data_type}"
            for name, data_type in types.items()
        )
        reader = self.table.spark.read.schema(schema).option(
            "basePath", self.table.path
        )
        return reader.parquet(
            *(escape_glob(f"{self.table.path}/{path}") for path in self.paths)
        )


def group_by_layout(table: Folder, footers: DataFrame) -> list[Layout]:
    """Group the output of ``read_footers`` by layout. As with any scan, the driver collects file paths, not data."""
    groups = footers.groupBy("folder_columns", "fields", "error").agg(
        collect_list("object_path").alias("paths")
    )
    layouts = []
    for partition_columns, fields, error, paths in sorted(
        groups.collect(), key=lambda group: min(group.paths)
    ):
        if error is not None:
            raise UnreadableFileError(f"Cannot read {table.path}/{min(paths)}: {error}")
        types = {
            name: data_type for name, data_type, is_readable in fields if is_readable
        }
        layouts.append(Layout(table, sorted(paths), partition_columns, types))
    return layouts


def read_by_layout(table: Folder) -> dict[str, DataFrame]:
    """Read ``table`` as one DataFrame per layout, keyed by the path of the layout's first file."""
    layouts = group_by_layout(table, read_footers(table, list_data_files(table)))
    dfs_by_path = {}
    for layout in layouts:
        # With a single layout, scan the table directory so that Spark avoids a lookup per file.
        df = (layout if len(layouts) > 1 else replace(layout, paths=[""])).scan()
        # If no partition uses a placeholder, drop the exact-value columns to preserve partition pruning.
        if not any(f"={PARTITION_PLACEHOLDER}" in path for path in layout.paths):
            df = df.drop(*(f"{EXACT_PREFIX}{name}" for name in layout.folder_columns))
        dfs_by_path[f"{table.path}/{layout.paths[0]}"] = restore_partition_values(df)
    return dfs_by_path
