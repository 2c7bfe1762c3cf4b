"""Write web pages to Zstandard WARC archives, and read such archives into a DataFrame of validated records."""

from __future__ import annotations

import io
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    sha2,
    unhex,
)

from homelake.llm.batches import map_rows
from homelake.llm.warc_format import (
    WarcError,
    compress_archive,
    decode_archive,
    format_record,
    labelled_digest,
    split_archive,
)
from homelake.operators.joins import join_lookup
from homelake.session import materialize_summary, materialize
from homelake.sources.files import list_files
from homelake.sources.storage import Folder

SUFFIX = ".warc.zst"
PAGE_ID_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "archive string, offset bigint, frame_bytes bigint, headers map<string, string>, payload binary, error string"

_BUFFER_BYTES = 2**20
_SECTION_SCHEMA = "archive string, start bigint, end bigint, dictionary_at bigint"


def _format_page_record(page: dict, warc_date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{page_id} {page['content_hash'].hex()}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    payload = page["payload"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "revisit" if page["is_revisit"] else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_HEADER] = str(page["page_id"])
    if page["is_revisit"]:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["original_id"]),
        }
    return format_record(
        headers, http_headers.encode() + (b"" if page["is_revisit"] else payload)
    )


def write_archives(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return each ``archive`` with its ``n_bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a response
    and the others as revisit records that refer to it. A null ``html`` becomes an empty payload and a null ``url``
    becomes ``about:blank``. Whitespace, control and non-ASCII characters in URLs are percent-encoded. A null id sorts
    lowest and gets no id header. Rows with the same id and payload produce identical records.

    The output directory must be empty. Each task writes one archive atomically, overwriting the output of any
    earlier task attempt.
    """
    folder = Folder(pages_df.sparkSession, path)
    if folder.entries():
        raise FileExistsError(f"Will not write archives to {path}: it is not empty")
    uri = folder.arrow_uri
    warc_date = (
        (fetched_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(pages: Iterator[dict]) -> Iterator[dict]:
        records = (_format_page_record(page, warc_date) for page in pages)
        if first_record := next(records, None):
            file_system, base_path = arrow_fs.FileSystem.from_uri(uri)
            name = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}"
            temp_path = f"{base_path}/.{uuid.uuid4().hex}.tmp"
            file_system.create_dir(base_path)
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                n_bytes = sum(
                    map(
                        stream.write,
                        compress_archive(chain([first_record], records), level),
                    )
                )
            file_system.move(temp_path, f"{base_path}/{name}")
            yield {"archive": name, "n_bytes": n_bytes}

    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    content_hash = unhex(sha2(payload, 256)).alias("content_hash")
    hashed_df = pages_df.select(
        "page_id", col("url").cast("string"), payload.alias("payload"), content_hash
    )
    originals_df = (
        hashed_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content_hash")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("n"))
        .filter("n > 1")
    )
    flagged_df = join_lookup(
        hashed_df, materialize_summary(originals_df.drop("n")), ["content_hash"], "left"
    ).withColumn(
        "is_revisit", expr("original_id IS NOT NULL AND NOT original_id <=> page_id")
    )
    return materialize(
        map_rows(flagged_df, write_partition, "archive string, n_bytes bigint")
    )


def read_archives(
    spark: SparkSession, path: str, strict: bool = True, section_bytes: int = 64 * 2**20
) -> DataFrame:
    """Read the ``.warc.zst`` files under ``path`` into one ``RECORD_SCHEMA`` row per record.

    The result is empty if there are no files. ``headers`` has lowercase keys, and ``payload`` is the content block
    without its HTTP headers. Each record's checksum, version, required headers, length and digests are validated.
    An invalid record fails the job if ``strict`` is set, and otherwise yields a row with an ``error``.

    Archives are streamed, so they can be of any size. Those larger than ``section_bytes`` are first split into
    sections of about that size, which are decoded in parallel.
    """
    if section_bytes < 1:
        raise ValueError("section_bytes must be positive")
    uri = Folder(spark, path).arrow_uri

    def open_archive(name: str) -> io.BufferedReader:
        file_system, base_path = arrow_fs.FileSystem.from_uri(uri)
        return io.BufferedReader(
            file_system.open_input_file(f"{base_path}/{name}"), _BUFFER_BYTES
        )

    def split_files(files: Iterator[dict]) -> Iterator[dict]:
        for file in files:
            with open_archive(file["archive"]) as stream:
                yield from (
                    file | section for section in split_archive(stream, section_bytes)
                )

    def read_sections(sections: Iterator[dict]) -> Iterator[dict]:
        for section in sections:
            name = section.pop("archive")
            with open_archive(name) as stream:
                for record in decode_archive(stream, **section):
                    if strict and "error" in record:
                        raise WarcError(
                            f"{name} at byte {record['offset']}: {record['error']}"
                        )
                    yield {"archive": name, **record}

    files_df = list_files(spark, path).selectExpr(
        "object_path AS archive", "size_bytes"
    )
    archives_df = files_df.filter(col("archive").endswith(SUFFIX))
    is_large = col("size_bytes") > section_bytes
    n_files, n_large, n_bytes = archives_df.agg(
        count("*"), count_if(is_large), F.sum("size_bytes")
    ).first()
    sections_df = archives_df.filter(~is_large).selectExpr("archive", "0L AS start")
    if n_large:
        splits_df = map_rows(
            archives_df.filter(is_large).repartition(n_large),
            split_files,
            _SECTION_SCHEMA,
        )
        sections_df = sections_df.unionByName(splits_df, allowMissingColumns=True)
    n_partitions = max(
        1,
        min(n_files, spark.sparkContext.defaultParallelism),
        (n_bytes or 0) // section_bytes,
    )
    return map_rows(sections_df.repartition(n_partitions), read_sections, RECORD_SCHEMA)


def index_records(records_df: DataFrame) -> DataFrame:
    """Build a metadata index of the valid records from ``read_archives``, resolving revisits to their originals.

    The columns are ``archive``, ``offset``, ``page_id``, ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest`` (hex SHA-1) and ``refers_to`` (a page id). A revisit gets the size and digest of the
    payload it refers to, or nulls if the original is not in ``records_df``.
    """
    metadata_df = materialize(
        records_df.filter("error IS NULL").selectExpr(
            "archive",
            "offset",
            f"try_cast(headers['{PAGE_ID_HEADER.lower()}'] AS bigint) AS page_id",
            "headers['warc-target-uri'] AS url",
            "headers['warc-type'] AS record_type",
            "headers[if(headers['warc-type'] = 'revisit', 'warc-refers-to', 'warc-record-id')] AS stored_in",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
        )
    )
    non_revisits_df = metadata_df.filter("record_type <> 'revisit'")
    revisits_df = metadata_df.filter("record_type = 'revisit'")
    referenced_df = join_lookup(
        non_revisits_df,
        materialize_summary(revisits_df.select("stored_in").distinct()),
        ["stored_in"],
        "left_semi",
    )
    originals_df = referenced_df.selectExpr(
        "stored_in", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    resolved_df = join_lookup(
        revisits_df.drop("payload_bytes", "payload_digest"),
        materialize_summary(originals_df.dropDuplicates(["stored_in"])),
        ["stored_in"],
        "left",
    )
    return non_revisits_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "stored_in"
    )
