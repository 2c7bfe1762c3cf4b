"""Utilities for creating, validating and reshaping DataFrames."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homelake.domain import ALL

log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema such as ``dept string, year int``."""
    return [field.split()[0] for field in schema.split(",")]


def missing_columns(df: DataFrame, expected: Iterable[str]) -> list[str]:
    present = set(df.columns)
    return [name for name in expected if name not in present]


def require_columns(df: DataFrame, expected: Iterable[str], dataset_name: str) -> None:
    """Fail fast if ``df`` is missing an expected column. ``dataset_name`` identifies it in the error message."""
    if missing := missing_columns(df, expected):
        raise MissingColumnsError(
            f"Missing columns in {dataset_name}: {', '.join(missing)}"
        )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows. The planner knows its size, and it starts no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def evaluate_once(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from recomputing the expensive ``columns``, which move to the end of the schema.

    Spark pushes a filter below a projection by inlining the projected expressions. Each predicate on a parsed
    column would repeat the parsing and soon make the generated code too large for the JVM to compile. A single-row
    unpivot blocks this predicate pushdown without changing the data, and unused columns are still pruned.
    """
    columns_sql = ", ".join(columns)
    unpivot_sql = (
        f"UNPIVOT INCLUDE NULLS (({columns_sql}) FOR unpivoted IN (({columns_sql})))"
    )
    return df.sparkSession.sql(
        f"SELECT * EXCEPT (unpivoted) FROM {{df}} {unpivot_sql}", df=df
    )


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery."""
    return df.agg(aggregate).scalar()


def unpivot_row(label_col: str, rows: Mapping[str, Mapping[str, Column]]) -> Column:
    """Return a generator column that unpivots a row into one row per key of ``rows``, with the key in ``label_col``."""
    structs = [
        F.struct(
            lit(key).alias(label_col),
            *(value.alias(name) for name, value in values.items()),
        )
        for key, values in rows.items()
    ]
    return inline(array(*structs))


def with_rollup_rows(
    dept_df: DataFrame,
    aggregates: Sequence[Column],
    key: str = "dept",
    by: Sequence[str] = (),
) -> DataFrame:
    """Append total rows computed with ``aggregates`` across all departments, and add a ``level`` column.

    Unlike ``rollup``, this yields the grand total for empty input too.
    """
    totals_df = (
        dept_df.groupBy(*by)
        .agg(*aggregates)
        .withColumns({"level": lit(ALL), key: lit(ALL)})
    )
    return dept_df.select(lit("dept").alias("level"), "*").unionByName(totals_df)


def cast_counts_to_bigint(summary_df: DataFrame, *columns: str) -> DataFrame:
    """Cast the decimal count ``columns`` of a small DataFrame to bigint. Overflows are logged and become null."""
    local_df = summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )
    for row in local_df.where(
        " OR ".join(f"{name} > {2**63 - 1}" for name in columns)
    ).collect():
        log.warning(
            "A count exceeds 64 bits and shows as null; the exact figures are %s",
            row.asDict(),
        )
    return local_df.withColumns(
        {name: col(name).try_cast("bigint") for name in columns}
    )
