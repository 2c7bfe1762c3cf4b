"""Pack tokenized documents into fixed-capacity sequences using harmonic bin packing (Lee and Lee, 1985).

A piece is in size class k if k pieces of its length fit in a sequence but k + 1 do not. A class-k sequence holds
exactly k pieces, so packing needs no search or coordination between workers: each task packs its own partition, with
one open sequence per class, and tokens are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from homelake.llm.batches import map_batches
from homelake.llm.expressions import text_or_empty
from homelake.llm.tokenizing import ID_BYTES, BatchTokenizer

MIXED_CLASS = 0
SEQUENCE_SCHEMA = """sequence_id bigint, size_class int, n_tokens bigint, input_ids binary, pieces array<struct<
    doc_id: bigint, row_no: bigint, doc_tokens: bigint, start: bigint, length: bigint, offset: bigint>>"""

_TOKENIZE_BATCH_BYTES = 4 * 2**20

# (document id, row number, document length in tokens, start offset in the document, token ids)
Piece = tuple[int | None, int, int, int, bytes]


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs pieces into sequences of ``capacity`` tokens, using size classes 1 to ``n_classes``.

    The last class also holds all shorter pieces, packed next-fit. Without splitting, pieces at the low end of a class
    would leave up to half of their sequence empty. A piece that would waste more than the ``max_padding`` fraction is
    therefore split into one that exactly fills the next class, and a remainder. With ``max_padding=1``, only
    documents longer than the capacity are split.
    """

    capacity: int = 2048
    n_classes: int = 20
    max_padding: float = 0.05

    def __post_init__(self):
        if self.capacity < 1 or self.n_classes < 1 or not 0 <= self.max_padding <= 1:
            raise ValueError(
                "capacity and n_classes must be positive, and max_padding between 0 and 1"
            )

    def cut(self, n_tokens: int) -> Iterator[tuple[int, int]]:
        """Split a document into pieces, yielding the start and length of each."""
        start = 0
        while start < n_tokens:
            length = min(n_tokens - start, self.capacity)
            size_class, padding = divmod(self.capacity, length)
            if (
                size_class < self.n_classes
                and padding > self.max_padding * self.capacity
            ):
                length = self.capacity // (size_class + 1)
            yield start, length
            start += length

    def pack(self, pieces: Iterable[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Yield each sequence's size class and pieces. Leftovers are packed first-fit decreasing as ``MIXED_CLASS``."""
        open_sequences: dict[int, list[Piece]] = defaultdict(list)
        last_class_tokens = 0
        for piece in pieces:
            size_class = min(self.capacity // _count_tokens(piece), self.n_classes)
            if size_class == self.n_classes:
                last_class_tokens += _count_tokens(piece)
                if last_class_tokens > self.capacity:
                    yield size_class, open_sequences.pop(size_class)
                    last_class_tokens = _count_tokens(piece)
            open_sequences[size_class].append(piece)
            if len(open_sequences[size_class]) == size_class < self.n_classes:
                yield size_class, open_sequences.pop(size_class)
        remaining = sorted(
            (piece for sequence in open_sequences.values() for piece in sequence),
            key=_count_tokens,
            reverse=True,
        )
        while remaining:
            free_capacity = self.capacity
            packed = []
            deferred = []
            for piece in remaining:
                fits = _count_tokens(piece) <= free_capacity
                (packed if fits else deferred).append(piece)
                free_capacity -= fits * _count_tokens(piece)
            yield MIXED_CLASS, packed
            remaining = deferred


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    packer: HarmonicPacker = HarmonicPacker(),
) -> DataFrame:
    """Tokenize every text, append ``eos_token_id``, and return one ``SEQUENCE_SCHEMA`` row per packed sequence.

    ``input_ids`` holds the unpadded sequence as little-endian unsigned 32-bit integers. Each entry in ``pieces``
    maps ``length`` tokens from ``start`` in a document to ``offset`` in the sequence. Every token of every
    document is in exactly one piece. Sequence ids are unique but not consecutive.

    A null or empty text yields only the EOS token. Rows with null or duplicate ids are packed normally and
    distinguished by ``row_no``. Each partition is sorted by id and text, so task retries produce the same output.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        id_offset = TaskContext.get().partitionId() << 32

        def iter_pieces() -> Iterator[Piece]:
            for row_no, (doc_id, text_ids) in enumerate(
                _tokenize(batches, tokenizer_broadcast.value), id_offset
            ):
                token_ids = text_ids + eos_bytes
                n_tokens = len(token_ids) // ID_BYTES
                for start, length in packer.cut(n_tokens):
                    yield doc_id, row_no, n_tokens, start, token_ids[
                        ID_BYTES * start : ID_BYTES * (start + length)
                    ]

        for sequence_id, (size_class, packed) in enumerate(
            packer.pack(iter_pieces()), id_offset
        ):
            yield {
                "sequence_id": sequence_id,
                "size_class": size_class,
                **_build_sequence(packed),
            }

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return map_batches(
        texts.sortWithinPartitions("doc_id", "text"), pack_partition, SEQUENCE_SCHEMA
    )


def _count_tokens(piece: Piece) -> int:
    return len(piece[-1]) // ID_BYTES


def _tokenize(
    batches: Iterator[pa.RecordBatch], worker_cache: dict
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each document's id and token ids.

    ``worker_cache`` is a broadcast value that a worker keeps across tasks, so the tokenizer stored in it is reused
    along with its word cache.
    """
    if "tokenizer" not in worker_cache:
        worker_cache["tokenizer"] = BatchTokenizer(worker_cache["definition"])
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        chunk_ids = (np.cumsum(sizes) - sizes) // _TOKENIZE_BATCH_BYTES
        for _, start, n_rows in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)
        ):
            chunk = batch.slice(start, n_rows)
            yield from zip(
                chunk["doc_id"].to_pylist(),
                worker_cache["tokenizer"].encode(chunk["text"]),
            )
            pa.default_memory_pool().release_unused()


def _build_sequence(pieces: list[Piece]) -> dict:
    piece_metadata, offset = [], 0
    for piece in pieces:
        piece_metadata.append((*piece[:-1], _count_tokens(piece), offset))
        offset += _count_tokens(piece)
    return {
        "n_tokens": offset,
        "input_ids": b"".join(piece[-1] for piece in pieces),
        "pieces": piece_metadata,
    }
