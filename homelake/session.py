"""Spark session setup, shared scratch storage, and helpers for jobs that run multiple actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs share most of their generated code; the default cache of 100 classes would evict it.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Many certificate pages are tiny; with the default of 4 MB, a task would read only 32 of them.
    "spark.sql.files.openCostInBytes": "256k",
    # Sketches are built per department and year; above the default of 128 groups, Spark falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}
_PARTITION_REDUCTION_FACTOR = 16


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for these jobs. The settings do not affect results."""
    builder = SparkSession.builder.appName("homelake").config(
        map={**_STARTUP_CONFIG, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    local_config = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for key, value in {
        **_DEFAULT_CONFIG,
        **(local_config if _is_local(spark) else {}),
    }.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``; only local sessions may do without it."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="homelake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on storage accessible to all executors."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage with a reliable checkpoint that survives executor loss."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize an aggregate that is much smaller than its input, coalescing first to write fewer files."""
    spark = summary.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return materialize(
        summary.coalesce(
            max(
                spark.sparkContext.defaultParallelism,
                n_partitions // _PARTITION_REDUCTION_FACTOR,
            )
        )
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the context and unpersist it on exit. Lost blocks are recomputed from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], T]], max_threads: int = 8
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_threads) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
