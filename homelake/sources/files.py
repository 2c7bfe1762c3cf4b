"""Distributed file I/O: list files, read whole files or numbered lines, and write files with explicit names.

Spark's readers skip empty files and many file names, and its writers generate their own names. Raw data must not lose
any file, so tasks here list, read and write through Arrow file systems.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    ltrim,
    rtrim,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homelake.operators.frames import create_local_df
from homelake.operators.joins import join_lookup
from homelake.session import materialize
from homelake.sources.registers import DEED_FILES, LAKE_OBJECTS
from homelake.sources.storage import Folder

# Tasks call this module's helpers, so pickle it by value to ship them to the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 32 * 2**20

_BUFFER_BYTES = 2**16
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 2**15
_FILES_PER_BATCH = 10_000
# Success markers and checksum files that Hadoop writes alongside its output.
_METADATA_FILE_PATTERN = r"(^|/)(_SUCCESS|\.[^/]*\.crc)\z"

# Escape colons, NUL, a dot, underscore or slash at the start of a path segment, and literal escape sequences.
_ESCAPE_CODES = "3A|00|2E|5F|2F|25|2B"
_UNSAFE_CHAR_PATTERN = re.compile(rf"[:\x00]|(?<![^/])[._/]|%(?={_ESCAPE_CODES})")
# A path segment that is empty or exceeds the file system's length limit continues in a subdirectory.
_CONTINUATION_MARKER = "%2B/+"
_MAX_NAME_BYTES = 240


def key_to_path(key: str) -> str:
    """Encode ``key`` as a path that is valid on any file system and visible to Spark. Ordinary keys are unchanged."""

    def encode_segment(segment: str) -> str:
        if len(segment.encode()) <= _MAX_NAME_BYTES:
            return segment or _CONTINUATION_MARKER
        chunk_size = _MAX_NAME_BYTES // 4
        return _CONTINUATION_MARKER.join(
            segment[i : i + chunk_size] for i in range(0, len(segment), chunk_size)
        )

    return "/".join(
        map(
            encode_segment,
            _UNSAFE_CHAR_PATTERN.sub(lambda m: f"%{ord(m[0]):02X}", key).split("/"),
        )
    )


def path_to_key(path: str) -> str:
    """Decode a path produced by ``key_to_path``."""
    return re.sub(
        f"%({_ESCAPE_CODES})",
        lambda m: chr(int(m[1], 16)),
        path.replace(_CONTINUATION_MARKER, ""),
    )


def map_files(
    rows: DataFrame,
    root: Folder,
    func: Callable[[arrow_fs.FileSystem, list[dict]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each batch of ``rows``, passing it a file system rooted at ``root``.

    ``func`` must yield dicts of columns matching ``schema``.
    """
    root_uri = root.arrow_uri
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = arrow_fs.FileSystem.from_uri(root_uri)
        subtree_fs = arrow_fs.SubTreeFileSystem(base_path, fs)
        for batch in batches:
            for columns in func(subtree_fs, batch.to_pylist()):
                yield pa.record_batch(columns, schema=arrow_schema)

    return rows.mapInArrow(process_batches, spark_schema)


def repartition_by_size(files: DataFrame) -> DataFrame:
    """Repartition ``files``, choosing the partition count from their total ``size_bytes``. Evaluates them twice."""
    n_files, n_bytes = files.agg(
        count("*"), zeroifnull(F.sum(col("size_bytes") + _OPEN_COST_BYTES))
    ).first()
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(1, min(n_files, max(n_cores, n_bytes // BLOCK_BYTES))))


def list_files(
    spark: SparkSession, root: str, names: Sequence[str] | None = None
) -> DataFrame:
    """List the path, size and modification time of all files under ``root``, or only under its subpaths ``names``.

    Empty and hidden files are included. The listing runs eagerly on the executors, parallelized by subdirectory.
    """
    folder = Folder(spark, root)
    if not folder.exists() or names is not None and not names:
        return create_local_df(spark, [], LAKE_OBJECTS.schema)

    def expand_entries(entries: DataFrame, recursive: bool) -> DataFrame:
        """Replace each entry that has no size with its file metadata or, for a directory, its contents."""

        def list_batch(fs: arrow_fs.FileSystem, batch: list[dict]) -> Iterator[dict]:
            resolved = [entry for entry in batch if entry["size_bytes"] is not None]
            yield {name: [entry[name] for entry in resolved] for name in batch[0]}
            for path in (
                entry["object_path"] for entry in batch if entry["size_bytes"] is None
            ):
                infos = fs.get_file_info([path])
                if not infos[0].is_file:
                    infos = fs.get_file_info(
                        arrow_fs.FileSelector(
                            path, allow_not_found=True, recursive=recursive
                        )
                    )
                for offset in range(0, len(infos), _FILES_PER_BATCH):
                    chunk = infos[offset : offset + _FILES_PER_BATCH]
                    yield {
                        "object_path": [info.path for info in chunk],
                        "size_bytes": [
                            info.size if info.is_file else None for info in chunk
                        ],
                        "modified_at": [info.mtime for info in chunk],
                    }

        return map_files(entries, folder, list_batch, LAKE_OBJECTS.schema)

    entries = create_local_df(
        spark, [(name, None, None) for name in names or [""]], LAKE_OBJECTS.schema
    )
    for _ in range(1 if names else 2):
        entries = expand_entries(entries, recursive=False).repartition(
            spark.sparkContext.defaultParallelism, "object_path"
        )
    return materialize(
        expand_entries(entries, recursive=True).where("size_bytes IS NOT NULL")
    )


def _list_content_files(root: Folder, names: Sequence[str]) -> DataFrame:
    return list_files(root.spark, root.path, names).where(
        ~col("object_path").rlike(_METADATA_FILE_PATTERN)
    )


def read_whole_files(root: Folder, subfolders: Sequence[str]) -> DataFrame:
    """Read the ``key``, ``modified_at`` and ``body`` of each file currently in ``subfolders``, including empty ones."""

    def read_batch(fs: arrow_fs.FileSystem, batch: list[dict]) -> Iterator[dict]:
        chunk_ids = np.cumsum([file["size_bytes"] for file in batch]) // BLOCK_BYTES
        for _, offset, n_files in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)
        ):
            chunk = batch[offset : offset + n_files]
            yield {
                "key": [path_to_key(file["object_path"]) for file in chunk],
                "modified_at": [file["modified_at"] for file in chunk],
                "body": [
                    _read_lines(fs, file["object_path"], 0, file["size_bytes"])
                    for file in chunk
                ],
            }

    listing = repartition_by_size(_list_content_files(root, subfolders))
    contents = map_files(
        listing, root, read_batch, "key string, modified_at timestamp, body binary"
    )
    return contents.withColumn("body", col("body").cast("string"))


def _read_lines(fs: arrow_fs.FileSystem, path: str, start: int, n_bytes: int) -> bytes:
    """Read the lines that start within a byte range, reading past its end to complete the last line."""
    with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline()
        text = stream.read(max(0, start + n_bytes - stream.tell()))
        return text + stream.readline() if text and not text.endswith(b"\n") else text


def read_numbered_lines(
    root: Folder, names: Sequence[str], document: Column, first_line_no: int = 1
) -> DataFrame:
    """Read the text files or directories ``names`` under ``root`` as ``document``, ``line_no`` and ``line_text``.

    ``document`` is an expression on a file's ``key``; files with the same value are numbered as one document, in
    file name order. Large files are split into blocks and read in parallel. A first pass counts the lines in each
    block so that the second can assign line numbers without persisting or shuffling the lines.
    """

    def read_block(fs: arrow_fs.FileSystem, block: dict) -> bytes:
        return _read_lines(fs, block["key"], block["start"], block["size_bytes"])

    def count_lines(fs: arrow_fs.FileSystem, batch: list[dict]) -> Iterator[dict]:
        texts = (read_block(fs, block) for block in batch)
        n_lines = [text.count(b"\n", 0, -1) + bool(text) for text in texts]
        yield {
            **{name: [block[name] for block in batch] for name in batch[0]},
            "n_lines": n_lines,
        }

    def read_batch(fs: arrow_fs.FileSystem, batch: list[dict]) -> Iterator[dict]:
        for block in batch:
            lines = pc.split_pattern(
                pa.array([read_block(fs, block).removesuffix(b"\n")]), b"\n"
            ).values
            line_numbers = block["first_line_no"] + np.arange(len(lines))
            yield {
                "document": pa.repeat(block["document"], len(lines)),
                "line_no": line_numbers,
                "line_text": lines,
            }

    blocks = (
        _list_content_files(root, names)
        .selectExpr(
            "object_path AS key",
            "size_bytes",
            f"explode(sequence(0, size_bytes, {BLOCK_BYTES})) AS start",
        )
        .withColumn("size_bytes", expr(f"least(size_bytes - start, {BLOCK_BYTES})"))
    )
    line_counts = map_files(
        repartition_by_size(blocks),
        root,
        count_lines,
        f"{blocks.schema.toNullable().toDDL()}, n_lines bigint",
    )
    running_total = F.sum("n_lines").over(
        Window.partitionBy("document").orderBy(length("key"), "key", "start")
    )
    offsets = line_counts.where("n_lines > 0").withColumn("document", document)
    offsets = materialize(
        offsets.withColumn(
            "first_line_no", first_line_no + running_total - col("n_lines")
        )
    )
    schema = (
        f"document {dict(offsets.dtypes)['document']}, line_no bigint, line_text binary"
    )
    numbered_lines = map_files(repartition_by_size(offsets), root, read_batch, schema)
    return numbered_lines.withColumn("line_text", col("line_text").cast("string"))


def read_drop_folder(
    spark: SparkSession, path: str, suffixes: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    """Read a directory's text files matching ``suffixes`` into the ``deed_files`` and ``deed_lines`` schemas.

    A file's modification time is used as ``received_at``. Its ID is a hash of its name and that time, so an
    unchanged file keeps its ID across runs. Line endings (LF or CRLF) and any byte order mark are stripped.
    """
    folder = Folder(spark, path)
    entries = [
        entry
        for entry in folder.entries()
        if not entry.is_folder and entry.name.endswith(suffixes)
    ]
    listing = create_local_df(
        spark,
        [(entry.name, entry.modified_at) for entry in entries],
        "file_name string, modified_at timestamp",
    ).withColumns(
        {
            "file_id": shiftrightunsigned(xxhash64("file_name", "modified_at"), 1),
            "received_at": col("modified_at"),
        }
    )
    numbered_lines = read_numbered_lines(
        folder, [entry.name for entry in entries], col("key")
    )
    lines = join_lookup(
        numbered_lines,
        listing.selectExpr("file_name AS document", "file_id"),
        ["document"],
    ).select("file_id", "line_no", rtrim("line_text", lit("\r")).alias("line_text"))
    headers = lines.where("line_no = 1").select(
        "file_id", ltrim("line_text", lit("\N{BOM}")).alias("header_line")
    )
    files = listing.join(headers, "file_id", "left").select(*DEED_FILES.columns)
    return materialize(files), lines.where("line_no > 1")


def write_named_files(documents: DataFrame, root: Folder) -> DataFrame:
    """Write each ``body`` to its ``key`` under ``root``; return each ``key`` with its ``outcome`` and ``message``.

    Files are written atomically (``written``) and existing files are skipped (``present``), so task retries and
    reruns are idempotent. Keys that resolve outside ``root`` are ``refused``. A file system error marks that file
    as ``failed`` without affecting the others.
    """

    def write_file(
        fs: arrow_fs.FileSystem, key: str, body: str
    ) -> tuple[str, str | None]:
        if posixpath.normpath(key).partition("/")[0] in ("", ".", ".."):
            return "refused", "The key leads out of the folder"
        target_path = key_to_path(key)
        temp_path = f"_drafts/{uuid.uuid4().hex}"
        try:
            if fs.get_file_info(target_path).is_file:
                return "present", None
            for folder in filter(None, ["_drafts", posixpath.dirname(target_path)]):
                fs.create_dir(folder)
            with fs.open_output_stream(temp_path) as stream:
                stream.write(body.encode())
            fs.move(temp_path, target_path)
        except OSError as error:
            return "failed", str(error)
        return "written", None

    def write_batch(fs: arrow_fs.FileSystem, batch: list[dict]) -> Iterator[dict]:
        outcomes, messages = zip(*(write_file(fs, **document) for document in batch))
        yield {
            "key": [document["key"] for document in batch],
            "outcome": outcomes,
            "message": messages,
        }

    schema = "key string, outcome string, message string"
    return materialize(
        map_files(documents.select("key", "body"), root, write_batch, schema)
    )


def utc_timestamp() -> str:
    """Return the current UTC time in the format used in landed file names."""
    return datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")
