"""Parquet tables with a declared schema, in Hive-style ``column=value`` directories that any engine can read.

The first partition column may hold any string. A value that is unsafe in a directory name is replaced by a hash-based
placeholder, and the original is stored in the data files, in an ``exact_NAME`` column that is null for all other values.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    octet_length,
    sha2,
    when,
)

from homelake.operators.frames import column_names, create_local_df, require_columns
from homelake.session import run_concurrently
from homelake.sources.staging import recover, staged_change
from homelake.sources.storage import Folder, escape_glob

log = logging.getLogger(__name__)

EXACT_PREFIX = "exact_"
PARTITION_PLACEHOLDER = "~"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# File systems limit names to 255 bytes, and percent-encoding can triple the length of a value.
_MAX_VALUE_BYTES = 64
# Characters that Spark percent-encodes in partition directory names.
_ESCAPED_CHAR_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_LAST_BATCH_MARKER = "_last_batch"
_OUTPUT_FILE_PATTERN = re.compile(
    rf"part-.*|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc|{_LAST_BATCH_MARKER}"
)


class NotAnOutputFolderError(ValueError):
    """Raised when a job's target directory contains something other than its own previous output."""


def check_safe_to_overwrite(
    folder: Folder, partition_column: str | None = None
) -> None:
    """Raise if the directory contains unrelated files, so that a mistyped path cannot cause data loss."""
    for entry in folder.entries():
        is_partition = partition_column is not None and entry.name.startswith(
            f"{partition_column}="
        )
        if not is_partition and not _OUTPUT_FILE_PATTERN.fullmatch(entry.name):
            raise NotAnOutputFolderError(
                f"Will not replace {folder.path}: it holds {entry.name!r}"
            )


def sanitize_partition_column(name: str) -> dict[str, Column]:
    """Return a path-safe version of string column ``name``, plus a column that preserves the replaced values."""
    value = col(name)
    is_unsafe = (
        ~octet_length(value).between(1, _MAX_VALUE_BYTES)
        | value.startswith(PARTITION_PLACEHOLDER)
        | value.contains("\0")
        | (value == _NULL_PARTITION)
    )
    placeholder = concat(lit(PARTITION_PLACEHOLDER), sha2(value, 256))
    return {
        name: when(is_unsafe, placeholder).otherwise(value),
        f"{EXACT_PREFIX}{name}": when(is_unsafe, value),
    }


def restore_partition_values(df: DataFrame) -> DataFrame:
    """Restore the original values replaced by ``sanitize_partition_column``."""
    exact_columns = {
        name: f"{EXACT_PREFIX}{name}"
        for name in df.columns
        if f"{EXACT_PREFIX}{name}" in df.columns
    }
    return df.withColumns(
        {name: coalesce(exact, name) for name, exact in exact_columns.items()}
    ).drop(*exact_columns.values())


@dataclass(frozen=True)
class Table:
    """A Parquet table. ``summary`` marks tables with only a few rows per partition, such as gold tables."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    summary: bool = False

    @classmethod
    def shaped_like(cls, df: DataFrame, path: str) -> Table:
        """Define an unpartitioned table with the schema of ``df``."""
        fields = (f"{name} {data_type}" for name, data_type in df.dtypes)
        return cls(df.sparkSession, path, ", ".join(fields))

    @property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    def read(self, without: list[Row] | None = None) -> DataFrame:
        """Read the table, pruning the partitions in ``without``. Return an empty DataFrame if nothing was written."""
        if not self.folder.exists():
            return create_local_df(self.spark, [], self.schema)
        df = self._scan(self.schema)
        if without:
            df = df.filter(~self._is_among(self._folder_values(without)))
        return restore_partition_values(df).select(*self.columns)

    def read_partitions(self, partitions: list[Row]) -> DataFrame:
        """Read the given partitions without opening other files or listing other top-level partition directories."""
        partition_values = self._folder_values(partitions)
        folder = self.folder
        subdirs = [
            path
            for path in sorted(
                {self._path_of(values[:1]) for values in partition_values}
            )
            if folder.has(path)
        ]
        if not subdirs:
            return create_local_df(self.spark, [], self.schema)
        df = self._scan(self.schema, subdirs)
        for name, values in zip(self.partition_by, zip(*partition_values)):
            df = df.filter(col(name).isin(sorted(set(values))))
        return restore_partition_values(
            df.filter(self._is_among(partition_values))
        ).select(*self.columns)

    def discover(self) -> tuple[DataFrame, tuple[str, ...]]:
        """Return the data with its schema inferred from the files, and the partition columns found in the paths.

        Partition values are read as strings. A table without files falls back to its declared schema and partitioning.
        """
        leaf_df, partition_columns = self._first_leaf()
        if leaf_df is None:
            return self.read(), self.partition_by
        schema = leaf_df.drop(
            *(f"{EXACT_PREFIX}{name}" for name in partition_columns)
        ).schema
        for name in partition_columns:
            schema.add(name, "string")
        return restore_partition_values(self._scan(schema.toDDL())), partition_columns

    def partition_sizes(self) -> DataFrame:
        """Return ``n_rows``, ``n_files`` and ``n_bytes`` for each partition."""
        df = restore_partition_values(
            self._scan(self.schema).select(
                "*", "_metadata.file_name", "_metadata.file_size"
            )
        )
        file_stats = df.groupBy(*self.partition_by, "file_name", "file_size").count()
        return file_stats.groupBy(*self.partition_by).agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_files"),
            F.sum("file_size").alias("n_bytes"),
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Existing data stays in place until the new data is fully written."""
        overwrite_tables([self], df)

    def append(self, df: DataFrame) -> None:
        """Append all rows of ``df``, or none if the job fails."""
        self._check_extendable()
        with staged_change(self.folder) as change:
            self._write(df, change.new)

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, recording the last batch ID to detect replays."""
        folder = self.folder
        has_files = self._check_extendable()
        if has_files and not folder.has(_LAST_BATCH_MARKER):
            raise NotAnOutputFolderError(
                f"Will not add batches to {self.path}: it was not filled by a stream"
            )
        if self.has_batch(batch_id):
            log.warning(
                "%s has batch %d already; it is not added again", self.path, batch_id
            )
            return
        with staged_change(folder) as change:
            self._write(df, change.new)
            change.marks[_LAST_BATCH_MARKER] = str(batch_id)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether ``append_batch`` has committed this batch. After an interruption, call ``recover`` first."""
        folder = self.folder
        return folder.has(_LAST_BATCH_MARKER) and batch_id <= int(
            folder.text_of(_LAST_BATCH_MARKER)
        )

    def rewrite_partitions(self, partitions: list[Row], df: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``, which may be derived from this table."""
        self._check_extendable()
        with staged_change(self.folder) as change:
            self._write(df, change.new)
            change.retire.extend(map(self._path_of, self._folder_values(partitions)))

    def recover(self) -> None:
        """Complete an interrupted commit. Jobs call this before reading a table they are about to modify."""
        recover(self.folder)

    def _scan(self, schema: str, subdirs: Sequence[str] = ()) -> DataFrame:
        """Scan the table, or only ``subdirs``. The explicit schema keeps codes like ``01`` as strings, even in paths."""
        names = subdirs or [entry.name for entry in self.folder.entries()]
        # Read the exact-value column only if a placeholder exists, so that other scans keep partition pruning.
        if placeholder_dir := next(
            (name for name in names if f"={PARTITION_PLACEHOLDER}" in name), None
        ):
            schema += f", `{EXACT_PREFIX}{placeholder_dir.partition('=')[0]}` string"
        paths = [f"{self.path}/{subdir}" for subdir in subdirs] or [self.path]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(escape_glob, paths))
        )

    def _first_leaf(self) -> tuple[DataFrame | None, tuple[str, ...]]:
        """Return a DataFrame for the first leaf directory with data files, and the partition columns in its path."""

        def iter_leaves(
            folder: Folder, columns: tuple[str, ...]
        ) -> Iterator[tuple[DataFrame, tuple[str, ...]]]:
            for name in (entry.name for entry in folder.entries()):
                if "=" in name:
                    yield from iter_leaves(
                        folder / name, (*columns, name.partition("=")[0])
                    )
                elif name.endswith(".parquet"):
                    yield self.spark.read.parquet(escape_glob(folder.path)), columns

        return next(iter_leaves(self.folder, ()), (None, ()))

    def _check_extendable(self) -> bool:
        """Raise if the existing partitioning or schema is incompatible. Return whether the table has data files."""
        self.recover()
        leaf_df, partition_columns = self._first_leaf()
        if leaf_df is None:
            return False
        if partition_columns != self.partition_by:
            raise NotAnOutputFolderError(
                f"Will not add to {self.path}: it is partitioned by {partition_columns}"
            )
        require_columns(
            leaf_df,
            [name for name in self.columns if name not in self.partition_by],
            self.path,
        )
        return True

    def _as_stored(self, df: DataFrame) -> DataFrame:
        first_key_is_string = (
            self.partition_by and dict(df.dtypes)[self.partition_by[0]] == "string"
        )
        return (
            df.withColumns(sanitize_partition_column(self.partition_by[0]))
            if first_key_is_string
            else df
        )

    def _folder_values(self, partitions: list[Row]) -> list[Row]:
        schema = (
            create_local_df(self.spark, [], self.schema)
            .select(*self.partition_by)
            .schema
        )
        partitions_df = create_local_df(
            self.spark,
            ([row[name] for name in self.partition_by] for row in partitions),
            schema,
        )
        return self._as_stored(partitions_df).select(*self.partition_by).collect()

    def _is_among(self, partition_values: list[Row]) -> Column:
        partition_key = concat_ws(
            "/", *(col(name).cast("string") for name in self.partition_by)
        )
        return partition_key.isin(
            ["/".join(map(str, values)) for values in partition_values]
        )

    def _path_of(self, values: Sequence) -> str:
        escaped = (
            _ESCAPED_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
            for value in values
        )
        return "/".join(
            f"{name}={value}" for name, value in zip(self.partition_by, escaped)
        )

    def _write(self, df: DataFrame, target: Folder) -> None:
        output_df = self._as_stored(self._clustered(df.select(*self.columns)))
        output_df.write.partitionBy(*self.partition_by).parquet(target.path)

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by the partition columns to reduce the number of output files."""
        if self.summary and self.partition_by:
            # File count dominates the write cost here, but AQE sizes tasks by bytes.
            return df.repartitionByRange(
                self.spark.sparkContext.defaultParallelism, *self.partition_by
            )
        # Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
        return df.hint("rebalance", *self.partition_by)


def overwrite_tables(tables: Sequence[Table], df: DataFrame) -> None:
    """Overwrite each of ``tables`` with ``df``. All writes are staged before any is committed."""
    with ExitStack() as stack:
        writes = []
        for table in tables:
            check_safe_to_overwrite(table.folder, *table.partition_by[:1])
            change = stack.enter_context(staged_change(table.folder))
            change.retire.append("")
            writes.append(partial(table._write, df, change.new))
        run_concurrently(df.sparkSession, writes)


def write_result(result: DataFrame, path: str) -> Table:
    """Write a report or model as an unpartitioned table, overwriting any previous run's output."""
    table = Table.shaped_like(result, path)
    table.overwrite(result)
    return table
