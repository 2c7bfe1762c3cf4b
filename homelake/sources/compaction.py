"""Compact the small files of a stored table without changing its rows."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    crc32,
    dense_rank,
    desc,
    floor,
    lit,
    regexp_replace,
    replace,
    struct,
    substr,
    url_decode,
    zeroifnull,
)

from homelake.operators.joins import join_lookup
from homelake.session import materialize
from homelake.sources.footers import (
    list_data_files,
    group_by_layout,
    parse_partition_values,
    read_footers,
)
from homelake.sources.staging import recover, staged_change
from homelake.sources.storage import Folder

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


def compact(table: Folder, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact partitions that have more files than their total size requires at ``target_bytes`` per file.

    Other partitions, and files that are already large enough, are not rewritten. Files are merged only if they share
    a schema and Spark can read all of their columns. The change is staged, so an interruption neither loses nor
    duplicates rows. Streaming writes are unaffected because the table tracks its committed batches.

    Returns one row per ``partition`` (a map of its values) with ``files_before``, ``bytes_before`` and ``files_after``.
    """
    if target_bytes < 1:
        raise ValueError("target_bytes must be positive")
    recover(table)
    files_before = files_after = list_data_files(table)
    # A merged file is smaller than the sum of its inputs, so a partition may need another pass.
    while _compact_partitions(table, files_after, target_bytes):
        files_after = list_data_files(table)

    stats = files_before.selectExpr(
        "folder", "1 AS files_before", "size_bytes AS bytes_before", "0 AS files_after"
    )
    combined_stats = stats.union(files_after.selectExpr("folder", "0", "0L", "1"))
    report = combined_stats.groupBy("folder").agg(
        *(F.sum(name).alias(name) for name in stats.columns[1:])
    )
    return report.select(
        parse_partition_values("folder").alias("partition"), *stats.columns[1:]
    )


def _plan_file_groups(footers: DataFrame, target_bytes: int) -> DataFrame:
    """Return the files to merge, each assigned to a file group (``bundle``).

    Files are sorted largest first and grouped by the ``target_bytes`` range containing their cumulative start offset.
    """
    group_keys = ("folder", "fields")
    size_window = Window.partitionBy(*group_keys).orderBy(
        desc("size_bytes"), "object_path"
    )
    group_id = floor(
        (F.sum("size_bytes").over(size_window) - col("size_bytes")) / target_bytes
    )
    n_files = count("*").over(Window.partitionBy(*group_keys, "bundle"))
    file_groups = footers.withColumn("bundle", group_id).withColumn("n_files", n_files)
    return materialize(file_groups.filter("n_files > 1 OR error IS NOT NULL"))


def _relative_path(root: Folder) -> Column:
    """Return the path of each row's source file, relative to ``root``."""
    encoded = regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", "")
    path = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return substr(path, lit(len(root.absolute.rstrip("/")) + 2))


def _compact_partitions(table: Folder, files: DataFrame, target_bytes: int) -> bool:
    """Run one compaction pass over the partitions with too many ``files``. Return whether any files were merged."""
    window = Window.partitionBy("folder")
    needs_compaction = count("*").over(window) > ceil(
        F.sum("size_bytes").over(window) / target_bytes
    )
    candidates = files.withColumn("is_crowded", needs_compaction).filter("is_crowded")
    if candidates.isEmpty():
        return False
    file_groups = _plan_file_groups(read_footers(table, candidates), target_bytes)
    is_readable = "forall(fields, f -> f.is_readable)"
    if skipped_file := file_groups.filter(f"NOT {is_readable}").first():
        log.warning(
            "Not merging files like %s: Spark cannot read all their columns",
            skipped_file.object_path,
        )
    if file_groups.filter(is_readable).isEmpty():
        return False
    _merge_files(table, file_groups.filter(is_readable))
    return True


def _merge_files(table: Folder, file_groups: DataFrame) -> None:
    n_bytes, max_group_id = file_groups.agg(
        F.sum("size_bytes"), F.max("bundle")
    ).first()
    n_tasks = max(
        table.spark.sparkContext.defaultParallelism,
        n_bytes // TARGET_FILE_BYTES,
        max_group_id + 1,
    )
    # Assign a partition's file groups to consecutive tasks so that each produces its own file. For an unpartitioned
    # table, assignment starts at task 0, which would otherwise write an empty file.
    group_index = (
        dense_rank().over(Window.partitionBy("folder", "fields").orderBy("bundle")) - 1
    )
    task_id = ((crc32("folder") + group_index) % n_tasks).cast("int")
    tasks = file_groups.select("object_path", task_id.alias("task"))
    with staged_change(table) as change:
        for layout in group_by_layout(table, file_groups):
            df = layout.scan().select(
                struct("*").alias("row"), _relative_path(table).alias("object_path")
            )
            repartitioned = (
                join_lookup(df, tasks, ["object_path"])
                .repartitionById(n_tasks, "task")
                .select("row.*")
            )
            repartitioned.write.mode("append").partitionBy(
                *layout.folder_columns
            ).parquet(change.new.path)
            change.retire.extend(layout.paths)
        _check_row_counts(file_groups, change.new)
    log.info("Merged %d files of %s", len(change.retire), table.path)


def _check_row_counts(old_footers: DataFrame, output_dir: Folder) -> None:
    footers = (old_footers, read_footers(output_dir, list_data_files(output_dir)))
    n_old, n_new = (df.agg(zeroifnull(F.sum("n_rows"))).first()[0] for df in footers)
    if n_old != n_new:
        raise RuntimeError(
            f"Merging made {n_new} rows of {n_old}, so the table is left as it was"
        )
