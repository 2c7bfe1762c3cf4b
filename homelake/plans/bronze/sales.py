"""Ingest the yearly sales files into the bronze layer, and read them back.

Each file is stored as ``dvf/YEAR/dvf_YEAR_STAMP_NAME/file_id=ID/section=header|lines/piece=N/part-M``. Reading the
chunks in name order reconstructs its text. Chunks are written in parallel, so a large file is not a bottleneck.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    right,
    when,
    zeroifnull,
)

from homelake.functions.dates import utc_date, format_utc_timestamp
from homelake.operators.frames import create_local_df
from homelake.sources.files import read_numbered_lines, read_whole_files
from homelake.sources.storage import Folder

log = logging.getLogger(__name__)

# Sales file extensions, and the years to match in a file name, in order of precedence.
ACCEPTED_SUFFIXES = (".txt", ".TXT", ".csv", ".CSV")
NAMED_YEARS = (2020, 2021, 2022, 2023)

# Size of each chunk's line number range, equivalent to several megabytes of text.
LINES_PER_PIECE = 50_000
# This offset gives all chunk IDs the same number of digits, so lexicographic order matches numeric order.
_FIRST_CHUNK_ID = 10**15

UPLOAD_SCHEMA = (
    "file_id bigint, upload_year int, landing_key string, header_line string"
)
_STORAGE_ERRORS = (OSError, Py4JJavaError, PySparkException)


def catalog_uploads(
    files: DataFrame, named_years: Sequence[int] = NAMED_YEARS
) -> DataFrame:
    """Filter ``files`` to sales files and derive the upload year and landing key of each.

    The year is taken from the file name, falling back to the modification time.
    """
    name = col("file_name")
    year_matches = [when(name.contains(str(year)), year) for year in named_years]
    key = format_string(
        "dvf/%1$d/dvf_%1$d_%2$s_%3$s",
        "upload_year",
        format_utc_timestamp("received_at"),
        name,
    )
    return (
        files.filter(right(name, lit(4)).isin(*ACCEPTED_SUFFIXES))
        .withColumn(
            "upload_year", coalesce(*year_matches, F.year(utc_date("modified_at")))
        )
        .select("file_id", "upload_year", key.alias("landing_key"), "header_line")
    )


def land_sales_files(files: DataFrame, lines: DataFrame, bronze_dir: str) -> DataFrame:
    """Ingest the sales files that are not in bronze yet, and return a report with one row per file.

    The ``status`` is ``landed``, ``present`` (from an earlier run) or ``failed`` (see ``message``). Each file is
    committed with a single rename, so an interrupted run leaves no partial files.
    """
    spark = files.sparkSession
    bronze = Folder(spark, bronze_dir)
    uploads = catalog_uploads(files).collect()

    outcomes: dict[int, tuple[str, str | None]] = {}
    pending = []
    for upload in uploads:
        try:
            if _landing_folder(bronze, upload).exists():
                outcomes[upload.file_id] = ("present", None)
            else:
                pending.append(upload)
        except _STORAGE_ERRORS as error:
            outcomes[upload.file_id] = _report_failure(upload, error)

    if pending:
        with (bronze / "_landing").staging() as staging:
            _write_chunks(pending, lines, staging)
            outcomes.update(
                {
                    upload.file_id: _publish_upload(upload, staging, bronze)
                    for upload in pending
                }
            )

    counts = Counter(status for status, _ in outcomes.values())
    log.info(
        "Sales files: %d landed, %d present, %d failed",
        counts["landed"],
        counts["present"],
        counts["failed"],
    )
    rows = [(*upload, *outcomes[upload.file_id]) for upload in uploads]
    return _with_file_sizes(
        create_local_df(spark, rows, f"{UPLOAD_SCHEMA}, status string, message string"),
        lines,
    )


def filter_upload_lines(uploads: Sequence[Row], lines: DataFrame) -> DataFrame:
    """Filter ``lines`` to the given uploads. Predicate pushdown lets the scan skip other files."""
    return lines.filter(col("file_id").isin([upload.file_id for upload in uploads]))


def _relative_landing_path(upload: Row) -> str:
    return f"{upload.landing_key}/file_id={upload.file_id}"


def _landing_folder(bronze: Folder, upload: Row) -> Folder:
    if ".." in upload.landing_key.split("/"):
        raise OSError("The file name leads out of the bronze folder")
    return bronze / _relative_landing_path(upload)


def _report_failure(upload: Row, error: Exception) -> tuple[str, str]:
    message = str(getattr(error, "java_exception", error))
    log.error("Could not land %s: %s", upload.landing_key, message)
    return "failed", message


def _write_chunks(uploads: list[Row], lines: DataFrame, staging: Folder) -> None:
    """Stage the uploads in chunks by line number. Range partitioning would cost one or two extra full scans."""
    with_header = create_local_df(staging.spark, uploads, UPLOAD_SCHEMA).filter(
        "header_line IS NOT NULL"
    )
    headers = with_header.selectExpr(
        "file_id", "'header' AS section", "0L AS line_no", "header_line AS line_text"
    )
    data_lines = filter_upload_lines(uploads, lines).withColumn("section", lit("lines"))
    chunk_id = expr(f"{_FIRST_CHUNK_ID} + greatest(line_no, 0) div {LINES_PER_PIECE}")
    # Assign each file's chunks to partitions round-robin, which causes less skew than hashing each chunk.
    n_partitions = int(staging.spark.conf.get("spark.sql.shuffle.partitions"))
    partition_id = pmod(F.hash("file_id") + chunk_id, n_partitions).cast("int")
    chunked = (
        headers.unionByName(data_lines)
        .repartitionById(n_partitions, partition_id)
        .withColumn("piece", chunk_id)
    )
    partition_columns = ["file_id", "section", "piece"]
    sorted_lines = chunked.sortWithinPartitions(*partition_columns, "line_no").drop(
        "line_no"
    )
    sorted_lines.write.partitionBy(*partition_columns).text(staging.path, lineSep="\n")


def _publish_upload(
    upload: Row, staging: Folder, bronze: Folder
) -> tuple[str, str | None]:
    try:
        staged_upload = staging / f"file_id={upload.file_id}"
        staged_upload.mark("_SUCCESS")
        staged_upload.move_to(_landing_folder(bronze, upload))
    except _STORAGE_ERRORS as error:
        return _report_failure(upload, error)
    return "landed", None


def _with_file_sizes(report: DataFrame, lines: DataFrame) -> DataFrame:
    sizes = lines.groupBy("file_id").agg(
        count("*").alias("n_lines"),
        F.sum(octet_length("line_text") + 1).alias("n_bytes"),
    )
    in_bronze = col("status") != "failed"
    return report.join(sizes, "file_id", "left").select(
        "file_id",
        "upload_year",
        "landing_key",
        *(
            zeroifnull(when(in_bronze, col(name))).alias(name)
            for name in ("n_lines", "n_bytes")
        ),
        "status",
        "message",
    )


def read_landed_uploads(
    spark: SparkSession, bronze_dir: str, years: Sequence[int]
) -> DataFrame:
    """List the bronze sales files for ``years`` with the same schema as ``catalog_uploads``."""
    bronze = Folder(spark, bronze_dir)

    def find_uploads(year: int, key: str) -> Iterator[Row]:
        for entry in (bronze / key).entries():
            if entry.name.startswith("file_id="):
                yield Row(
                    file_id=int(entry.name.removeprefix("file_id=")),
                    upload_year=year,
                    landing_key=key,
                )
            elif entry.is_folder:
                yield from find_uploads(year, f"{key}/{entry.name}")

    uploads = [upload for year in years for upload in find_uploads(year, f"dvf/{year}")]
    headers = read_whole_files(
        bronze,
        [f"{_relative_landing_path(upload)}/section=header" for upload in uploads],
    ).select(
        _extract_file_id().alias("file_id"),
        regexp_replace("body", r"\n\z", "").alias("header_line"),
    )
    uploads_df = create_local_df(
        spark, uploads, "file_id bigint, upload_year int, landing_key string"
    )
    return uploads_df.join(headers, "file_id", "left")


def read_landed_lines(
    spark: SparkSession, bronze_dir: str, uploads: Sequence[Row]
) -> DataFrame:
    """Read the lines of the given bronze files with the schema of the ``deed_lines`` table."""
    bronze = Folder(spark, bronze_dir)
    section_paths = [
        f"{_relative_landing_path(upload)}/section=lines" for upload in uploads
    ]
    lines = read_numbered_lines(
        bronze,
        [path for path in section_paths if bronze.has(path)],
        _extract_file_id(),
        2,
    )
    return lines.withColumnRenamed("document", "file_id")


def _extract_file_id() -> Column:
    return regexp_extract(
        "key", r"/file_id=(-?[0-9]+)/section=[a-z]+/(?:piece=[0-9]+/)?[^/]+\z", 1
    ).cast("bigint")
