"""Distributed row numbering for groups that are too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from homelake.operators.joins import join_lookup
from homelake.session import materialize_summary


def number_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add zero-based row numbers within each ``by`` group, ordered by the ``block`` column and then ``order_by``.

    Each block is sorted separately and offset by the row count of the preceding blocks. ``df`` is scanned twice.
    """
    keys = [*by, "block"]
    offset = F.sum("count").over(Window.partitionBy(*by).orderBy("block")) - col(
        "count"
    )
    offsets_df = materialize_summary(
        df.groupBy(*keys).count().select(*keys, offset.alias("rows_before"))
    )
    row_number = (
        col("rows_before")
        + F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        - 1
    )
    return (
        join_lookup(df, offsets_df, keys)
        .withColumn(output_col, row_number)
        .drop("block", "rows_before")
    )
