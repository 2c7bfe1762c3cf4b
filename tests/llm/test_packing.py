"""Tests for tokenization and harmonic packing: lossless round trips, size classes and padding."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from homelake.llm import tokenizing
from homelake.llm.packing import MIXED_CLASS, HarmonicPacker, pack_documents
from homelake.llm.queries import harmonic_packing
from homelake.llm.recipe import TOKENIZER_FILE
from tests.llm.corpora import EDGE_CASE_ROWS, prose

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2029\u3000aé日😀7.,'s",
    "  ",
    "'ll",
    "<|endoftext|>",
]


def encode_texts(
    tokenizer: tokenizing.BatchTokenizer, texts: pa.Array
) -> list[list[int]]:
    return [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode(texts)]


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return f"{tokenizer_dir}/{TOKENIZER_FILE}"


@pytest.fixture(scope="module")
def ids_of(path):
    reference_tokenizer = Tokenizer.from_file(path)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def batch_tokenizer(path):
    return tokenizing.BatchTokenizer(Path(path).read_text(encoding="utf-8"))


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=4)
)
def test_word_cache_preserves_token_ids(batch_tokenizer, ids_of, texts):
    sliced = pa.array(["skipped text", *texts]).slice(1)
    assert encode_texts(batch_tokenizer, sliced) == [ids_of(text) for text in texts]


def test_cache_eviction_preserves_token_ids(batch_tokenizer, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_MEMO_BYTES", 100)
    for text in map(prose, range(3)):
        assert encode_texts(batch_tokenizer, pa.array([text])) == [ids_of(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(tokenizer_dir):
    tokenizer_json = Path(tokenizer_dir, "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode(prose(1), add_special_tokens=False)
        .ids
    )
    assert encode_texts(
        tokenizing.BatchTokenizer(tokenizer_json), pa.array([prose(1), ""])
    ) == [expected, []]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 700)),
    st.integers(1, 256),
    st.integers(1, 12),
    st.sampled_from([0.05, 0.2, 1]),
)
def test_class_k_sequence_contains_k_pieces_of_that_class(
    lengths, capacity, n_classes, max_padding
):
    packer = HarmonicPacker(capacity, n_classes, max_padding)
    pieces = [
        (k, k, n, start, bytes(4 * size))
        for k, n in enumerate(lengths)
        for start, size in packer.cut(n)
    ]
    packed = list(packer.pack(pieces))
    assert (
        sorted(piece for _, sequence_pieces in packed for piece in sequence_pieces)
        == pieces
    )
    assert sum(len(piece[-1]) // 4 for piece in pieces) == sum(lengths)
    for size_class, sequence_pieces in packed:
        sizes = [len(piece[-1]) // 4 for piece in sequence_pieces]
        assert 0 < sum(sizes) <= capacity
        if MIXED_CLASS != size_class < n_classes:
            assert [capacity // size for size in sizes] == [size_class] * size_class


def test_splits_only_pieces_exceeding_capacity_or_max_padding():
    assert list(HarmonicPacker().cut(2048 + 1400)) == [
        (0, 2048),
        (2048, 1024),
        (3072, 341),
        (3413, 35),
    ]
    assert list(HarmonicPacker().cut(1000)) == [(0, 1000)]
    assert list(HarmonicPacker(max_padding=1).cut(1400)) == [(0, 1400)]


def test_edge_case_rows_round_trip_through_packing(odd_docs, no_docs, path, ids_of):
    pieces_by_row = defaultdict(dict)
    for sequence in pack_documents(odd_docs, path, 1).collect():
        ids = np.frombuffer(sequence.input_ids, "<u4").tolist()
        for piece in sequence.pieces:
            pieces_by_row[piece.row_no, piece.doc_id][piece.start] = ids[
                piece.offset : piece.offset + piece.length
            ]
    actual = [
        (doc_id, tuple(i for start in sorted(pieces) for i in pieces[start]))
        for (_, doc_id), pieces in pieces_by_row.items()
    ]
    assert Counter(actual) == Counter(
        (doc_id, (*ids_of(text), 1)) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert pack_documents(no_docs, path, 1).collect() == []


def test_realistic_corpus_packs_contiguously_with_low_padding(
    spark, data_dir, documents, ids_of
):
    expected = {
        row.doc_id: np.array([*ids_of(row.text), 1], "<u4") for row in documents
    }
    pieces = harmonic_packing(spark, data_dir).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_lengths[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)
