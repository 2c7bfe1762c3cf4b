"""Batch tokenization with a per-word cache of token ids."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4

_MAX_MEMO_BYTES = 32 * 2**20
_TEXTS_PER_CALL = 1000


def supports_word_splitting(definition: dict) -> bool:
    """Return whether splitting before whitespace, and between a letter and a period or comma, preserves token ids.

    This holds for plain byte-level BPE, whose pre-tokenizer regex always splits at those positions.
    """
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition["model"].get("dropout")
        and not any(
            t["rstrip"] or t["single_word"] or re.search(r"[\s.,]", t["content"])
            for t in added_tokens
        )
    )


class BatchTokenizer:
    """Produces the same ids as the ``tokenizers`` library for the JSON ``definition``, without adding special tokens.

    Most words in a corpus are repeats. When the tokenizer supports it, texts are split into words, only cache misses
    are encoded by the library, and the ids are reassembled with Arrow.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = supports_word_splitting(json.loads(definition))
        self._memo = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.large_binary())}
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids packed as little-endian uint32 values. ``texts`` must not contain nulls."""
        if not self._by_word:
            return list(self._encode_each(texts.to_pylist()))
        words, word_offsets = _split_into_words(texts.cast(pa.string()))
        dict_encoded = words.dictionary_encode()
        _, offsets, ids = (
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices).buffers()
        )
        bounds = np.frombuffer(offsets, np.int64)[word_offsets].tolist()
        return [ids[start:end].to_pybytes() for start, end in pairwise(bounds)]

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        if self._memo.nbytes > _MAX_MEMO_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            self._memo = self._memo[: len(self._memo) // 2]
        # Looking up cached words in the batch is much cheaper than rebuilding a hash table of the cache per batch.
        batch_indices = (
            pc.index_in(self._memo["word"], distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._memo) + np.arange(len(new_words))
        new_ids = list(
            self._encode_each(new_words.to_numpy(zero_copy_only=False).tolist())
        )
        self._memo = pa.concat_batches(
            [
                self._memo,
                pa.record_batch([new_words, new_ids], schema=self._memo.schema),
            ]
        )
        return self._memo["ids"].take(cache_indices)

    def _encode_each(self, texts: list[str]) -> Iterator[bytes]:
        # Spark allocates one core per task, so the library's own threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield struct.pack(f"<{len(encoding)}I", *encoding.ids)


def _split_into_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return all words with their leading whitespace, and each text's first word index followed by the total count."""
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    spaces = 2 + np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
    # Printable ASCII and two-byte characters from U+00C0 are never whitespace. Missing a split point is harmless.
    prev_bytes = data[spaces - 1]
    lead_bytes = data[spaces - 2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        spaces[
            ((prev_bytes > 0x20) & (prev_bytes < 0x7F))
            | ((lead_bytes >= 0xC3) & (lead_bytes <= 0xDF))
        ]
    ] = True
    punctuation = 1 + np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[
        punctuation[
            (data[punctuation - 1] >= ord("a")) & (data[punctuation - 1] <= ord("z"))
        ]
    ] = True
    is_boundary[bounds] = True
    split_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(split_offsets, bounds)
