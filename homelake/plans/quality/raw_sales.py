"""Pre-load data quality checks for the raw sales files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    row_number,
    split,
)

from homelake.domain import SALES_HEADERS
from homelake.functions.text import is_blank
from homelake.plans.silver.cleaning import VALID_SALE_CONDITION, parse_sales
from homelake.sources.sales_text import parse_headers, split_lines

_IS_LOADABLE = "shape IN ('ok', 'short')"


def probe_first_lines(
    uploads: DataFrame, lines: DataFrame, n_lines: int = 10
) -> DataFrame:
    """Count total and blank fields in the first ``n_lines`` lines of each sales file, including the header.

    Lines are split on every ``|``, ignoring quotes, to show how a naive reader would parse the file.
    """
    # Spark applies the limit in each task before the shuffle, so a large file is never fully sorted.
    numbered_lines = lines.withColumn(
        "place", row_number().over(Window.partitionBy("file_id").orderBy("line_no"))
    )
    data_lines = (
        numbered_lines.filter(col("place") <= n_lines)
        .join(uploads, "file_id")
        .selectExpr(
            "file_id", "place + int(header_line IS NOT NULL) AS line_pos", "line_text"
        )
    )
    headers = uploads.selectExpr("file_id", "1 AS line_pos", "header_line AS line_text")
    return (
        headers.unionByName(data_lines)
        .filter((col("line_pos") <= n_lines) & ~is_blank("line_text"))
        .withColumn("field", explode(split("line_text", r"\|")))
        .groupBy("file_id", "line_pos")
        .agg(
            count("*").cast("int").alias("n_fields"),
            count_if(is_blank("field")).cast("int").alias("n_blank"),
        )
    )


def audit_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report each file's missing header columns, line counts by shape, and number of valid rows."""
    conditions = {
        "n_lines": "true",
        **{
            f"n_{shape}": f"shape = '{shape}'"
            for shape in ("ok", "short", "long", "blank")
        },
        "n_usable": f"{_IS_LOADABLE} AND {VALID_SALE_CONDITION}",
    }
    counts = (
        parse_sales(split_lines(files, lines))
        .groupBy("file_id")
        .agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    headers = parse_headers(files).select("file_id", "n_columns", "missing_columns")
    return headers.join(counts, "file_id", "left").fillna(0, list(conditions))


def diff_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the raw rows whose occurrence count differs between each year's first and latest upload.

    Rows have no primary key, so a correction appears as one deleted row and one inserted row.
    """
    year_window = Window.partitionBy("upload_year").orderBy("landing_key", "file_id")
    version_flags = {
        "is_old": lag("file_id").over(year_window).isNull(),
        "is_new": lead("file_id").over(year_window).isNull(),
    }
    compared_uploads = uploads.withColumns(version_flags).filter("is_old != is_new")
    return (
        split_lines(compared_uploads, lines, keep=["upload_year", "is_old"])
        .filter(_IS_LOADABLE)
        .groupBy("upload_year", *SALES_HEADERS)
        .agg(count_if("is_old").alias("n_old"), count_if(~col("is_old")).alias("n_new"))
        .filter("n_old != n_new")
    )
