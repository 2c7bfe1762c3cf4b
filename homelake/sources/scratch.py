"""Disk-efficient scratch storage for intermediate tables with roughly as many rows as the input.

A checkpoint stores data by row and retains its shuffle files until the JVM runs garbage collection.
Scratch tables use columnar compression, and their shuffle files are released as soon as the write completes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from homelake.session import new_scratch_path
from homelake.sources.storage import Folder, escape_glob

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for every action in the session that finishes while the context is active."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        # Never restore "true": an overlapping context in another thread may have already disabled cleanup.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def store(df: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize ``df`` to a new scratch directory that survives executor loss."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def stored(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``df`` like ``store``, deleting its scratch directory when the context exits successfully."""
    with Folder(
        df.sparkSession, new_scratch_path(df.sparkSession, label)
    ).staging() as folder:
        yield _write_and_read(df, folder.path)
