"""Stream a partition through Python in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES = 4 * 2**20
_BATCH_ROWS = 5000
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at a few megabytes unless the session already sets a byte limit.

    By default, Spark sends up to 10,000 texts to Python in one batch.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_CONF, conf.get(_BATCH_BYTES_CONF, str(_BATCH_BYTES)))
    return df


def to_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Buffer ``rows`` into batches, flushing at ``_BATCH_ROWS`` rows or about ``_BATCH_BYTES`` of text and bytes."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += sum(
            len(value) for value in row.values() if isinstance(value, (str, bytes))
        )
        if n_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition of ``df`` and return the rows it yields."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return limit_arrow_batch_size(df).mapInArrow(
        lambda batches: to_batches(func(batches), arrow_schema), spark_schema
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to an iterator over each partition's rows, in order, and return the rows it yields."""
    return map_batches(
        df,
        lambda batches: func(row for batch in batches for row in batch.to_pylist()),
        schema,
    )
