"""Parse pipe-delimited sales data using each source file's own header.

Spark's CSV reader applies one header to all files in a read, which would silently misalign the columns of a year
published in a different order. Lines are therefore kept as plain text until they are joined to their file's header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    get,
    lit,
    size,
    when,
)

from homelake.domain import SALES_HEADERS
from homelake.functions.text import is_blank, split_fields, unquote, unquote_all
from homelake.operators.frames import evaluate_once
from homelake.operators.joins import join_lookup


def parse_headers(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each file's ``n_columns``, ``missing_columns`` and the index of each known column (-1 if missing)."""
    headers = files.withColumn("names", coalesce(split_fields("header_line"), array()))
    return headers.withColumn("names", unquote_all("names")).select(
        "file_id",
        *keep,
        size("names").alias("n_columns"),
        array_except(lit(sorted(SALES_HEADERS.values())), "names").alias(
            "missing_columns"
        ),
        *(
            (array_position("names", header) - 1).cast("int").alias(f"{column}_at")
            for column, header in SALES_HEADERS.items()
        ),
    )


def split_lines(
    files: DataFrame, lines: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Split each line of ``files`` into raw sales fields, adding its ``shape`` and the file-level columns in ``keep``.

    ``shape`` is ``blank`` for blank lines, otherwise ``ok``, ``short`` or ``long`` depending on the field count
    relative to the header. Fields that are empty or missing from the line or header are null. Values are not trimmed.
    """
    n_fields = size("fields")
    n_columns = col("n_columns")
    shape = (
        when(is_blank("line_text"), "blank")
        .when(n_fields == n_columns, "ok")
        .when(n_fields < n_columns, "short")
        .otherwise("long")
    )
    parsed = (
        join_lookup(lines, parse_headers(files, keep), ["file_id"])
        .withColumn("fields", split_fields("line_text"))
        .select(
            "file_id",
            "line_no",
            *keep,
            shape.alias("shape"),
            *(get("fields", f"{column}_at").alias(column) for column in SALES_HEADERS),
        )
        .withColumns({column: unquote(column) for column in SALES_HEADERS})
    )
    return evaluate_once(parsed, "shape", *SALES_HEADERS)


def read_sales_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the output of ``split_lines`` without blank lines."""
    return split_lines(files, lines).filter(col("shape") != "blank")
