"""Tasks that die half way and run again change no result."""

import uuid
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from functools import partial
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import monotonically_increasing_id, udf

import corpus_pipeline
from homelake.llm import queries
from homelake.session import build_session, run_concurrently

JOBS = [
    corpus_pipeline.run,
    queries.kd_tree_shards,
    queries.repaired_chats,
    queries.toxicity_scores,
    queries.archived_pages,
    queries.secret_spans,
]
FAILING_ROW = 70


def changed_by_retries(data_dir: str, failures: Path) -> list[str]:
    """The jobs whose result changes if each task that reads a table fails once, leaving a file in ``failures``."""
    small_batches = {
        f"spark.sql.execution.{kind}.maxRecordsPerBatch": "10"
        for kind in ("arrow", "python.udf")
    }
    spark = build_session("local[6, 2]", {"spark.driver.memory": "3g", **small_batches})
    spark.sparkContext.setLogLevel("OFF")
    read = DataFrameReader.parquet

    @udf("boolean")
    def survives(row_id: int) -> bool:
        task = TaskContext.get()
        if task.attemptNumber() == 0 and row_id % 2**33 == FAILING_ROW:
            (failures / f"{task.getLocalProperty('job')}.{uuid.uuid4().hex}").touch()
            raise OSError("A failure made up for the test")
        return True

    def read_unreliably(reader, *paths):
        return read(reader, *paths).filter(survives(monotonically_increasing_id()))

    def result(job) -> Counter:
        spark.sparkContext.setLocalProperty("job", job.__name__)
        return Counter(map(repr, job(spark, data_dir).collect()))

    runs = [partial(result, job) for job in JOBS]
    with spark:
        undisturbed = run_concurrently(spark, runs)
        with patch.object(DataFrameReader, "parquet", read_unreliably):
            retried = run_concurrently(spark, runs)
    return [
        job.__name__
        for job, first, second in zip(JOBS, undisturbed, retried)
        if first != second
    ]


def test_every_operator_gives_the_same_rows_after_failed_attempts(
    data_dir, tokenizer_dir, tmp_path
):
    # The shared session allows a task only one attempt, and a process can have only one session.
    with ProcessPoolExecutor(1, get_context("spawn")) as process:
        assert process.submit(changed_by_retries, data_dir, tmp_path).result() == []
    assert {failure.stem for failure in tmp_path.iterdir()} == {
        job.__name__ for job in JOBS
    }
