"""Near-duplicate detection with SimHash (Charikar, 2002), using an exact tiled comparison of fingerprints.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance. Fingerprints are
therefore grouped into tiles by popcount, and only tile pairs whose popcounts differ by at most the radius are compared,
using XOR and bit counts in NumPy. The bound also holds per fingerprint segment and is additive across segments, so
larger corpora use more segments to prune more tile pairs: one segment skips two thirds of all comparisons, and eight
skip all but one in 4,000. Pruning never drops a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, islice, pairwise, repeat
from math import comb, prod
from operator import mul

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from homelake.llm.batches import limit_arrow_batch_size
from homelake.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from homelake.llm.corpus import filter_kept_documents, row_hash
from homelake.llm.expressions import text_or_empty
from homelake.operators.joins import join_lookup
from homelake.session import materialize_summary, materialize

BITS = 64
SHINGLE_SEED = 42

_SHINGLES_PER_BATCH = 2**15
_ROWS_PER_BATCH = 64
_PAIRS_PER_BATCH = 2**18
_MAX_SEGMENTS = 16
# Approximate cost of shuffling a fingerprint to one additional tile, measured in comparisons.
_SHUFFLE_COST = 500


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash of UTF-8 text. Each bit is a majority vote over the shingle hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace. Text with fewer than ``shingle_words`` words
    forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while (hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")).size:
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8), bitorder="little")
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += hash_batch.size
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, ``row_hash`` and 64-bit ``fingerprint``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                [fingerprint(text.as_py(), shingle_words) for text in batch["text"]],
                pa.int64(),
            )
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    texts = limit_arrow_batch_size(docs).select(
        "doc_id", row_hash(), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(
        fingerprint_batches,
        f"doc_id {texts.dtypes[0][1]}, row_hash bigint, fingerprint bigint",
    )


def _segment_widths(n_segments: int) -> list[int]:
    return [(BITS + k) // n_segments for k in range(n_segments)]


def choose_segments(n_fingerprints: int, radius: int) -> int:
    """Return the segment count that minimises comparison and shuffle cost, assuming random fingerprints."""

    def estimate_cost(n_segments: int) -> float:
        n_neighbour_cells = sum(
            2**k * comb(n_segments, k) * comb(radius, k) for k in range(radius + 1)
        )
        same_cell_prob = prod(
            comb(2 * width, width) / 4**width for width in _segment_widths(n_segments)
        )
        return n_neighbour_cells * (n_fingerprints * same_cell_prob + _SHUFFLE_COST)

    return min(range(1, _MAX_SEGMENTS + 1), key=estimate_cost)


def _cell_key_and_offsets(n_segments: int, radius: int) -> tuple[Column, list[int]]:
    """Return the mixed-radix cell key of segment popcounts and the non-negative offsets to cells within ``radius``."""
    widths = _segment_widths(n_segments)
    strides = list(accumulate((width + 1 for width in widths[:-1]), mul, initial=1))
    cell_key = lit(0).cast("bigint")
    distance_by_offset = {0: 0}
    for width, first_bit, stride in zip(widths, accumulate(widths, initial=0), strides):
        segment = shiftrightunsigned(shiftleft("fingerprint", first_bit), BITS - width)
        cell_key += bit_count(segment).cast("bigint") * stride
        for offset, distance in list(distance_by_offset.items()):
            for delta in range(distance - radius, radius - distance + 1):
                next_offset = offset + delta * stride
                distance_by_offset[next_offset] = min(
                    distance + abs(delta), distance_by_offset.get(next_offset, radius)
                )
    return cell_key, sorted(offset for offset in distance_by_offset if offset >= 0)


def _iter_tiles(tiles: pa.ListArray) -> Iterator[np.ndarray]:
    values = tiles.values.to_numpy()
    return (
        values[start:end] for start, end in pairwise(tiles.offsets.to_numpy().tolist())
    )


def _compare_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield ``(2, n)`` arrays of fingerprint pairs within Hamming distance ``radius``."""
    for start in range(0, len(left), _ROWS_PER_BATCH):
        distances = np.bitwise_count(
            (left[start : start + _ROWS_PER_BATCH, None] ^ right).view(np.uint64)
        )
        if distances.min() <= radius:
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            yield np.stack([left[start + rows], right[columns]])


def _link_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        for left, right in zip(
            _iter_tiles(batch["ours"]), _iter_tiles(batch["theirs"])
        ):
            for pairs in _compare_tiles(left, right, radius):
                buffer.append(pairs)
                n_buffered += pairs.shape[1]
                if n_buffered >= _PAIRS_PER_BATCH:
                    yield to_star_edges(*np.hstack(buffer))
                    buffer, n_buffered = [], 0
    if buffer:
        yield to_star_edges(*np.hstack(buffer))


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    radius: int,
    n_segments: int,
    tile_size: int = 2048,
) -> DataFrame:
    """Return ``EDGE_SCHEMA`` edges connecting all ``fingerprint`` values within ``radius`` bits, directly or transitively.

    Each cell of equal popcounts is split into tiles of about ``tile_size`` fingerprints, and each tile pair is a unit
    of work. Tasks incrementally reduce their matches to star graphs, so a dense cluster never emits all its pairs.
    """
    cell_key, offsets = _cell_key_and_offsets(n_segments, radius)
    with_cells = distinct_fingerprints.select("fingerprint", cell_key.alias("cell"))
    oversized_cells = (
        with_cells.groupBy("cell")
        .agg(ceil(count("*") / tile_size).alias("n_tiles"))
        .filter("n_tiles > 1")
    )
    oversized_cells = materialize_summary(oversized_cells)

    def add_tile_count(df: DataFrame) -> DataFrame:
        return join_lookup(df, oversized_cells, ["cell"], "left").fillna({"n_tiles": 1})

    tiles = materialize_summary(
        add_tile_count(with_cells)
        .groupBy("cell", pmod(xxhash64("fingerprint"), "n_tiles").alias("tile"))
        .agg(collect_list("fingerprint").alias("theirs"))
    )
    replicated_tiles = tiles.withColumn(
        "step", explode(expr(f"array({', '.join(map(str, offsets))})"))
    )
    probe_tiles = add_tile_count(
        replicated_tiles.withColumn("cell", expr("cell + step"))
    ).selectExpr(
        "cell",
        "theirs AS ours",
        "explode(sequence(if(step = 0, tile, 0), n_tiles - 1)) AS tile",
    )
    tile_pairs = probe_tiles.join(tiles.hint("merge"), ["cell", "tile"]).select(
        "ours", "theirs"
    )
    return tile_pairs.mapInArrow(
        lambda batches: _link_tiles(batches, radius), EDGE_SCHEMA
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_hash``, ``fingerprint``, ``component_id`` and ``kept`` flag.

    Documents are linked if their fingerprints are within Hamming distance ``radius``. Each connected component is
    identified by its smallest document id, and that document is kept. Fingerprints are deduplicated before
    comparison, so each is compared only once regardless of how many documents share it.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. A component's id is null only if all
    its document ids are null. If several texts share the smallest id, the one with the smallest hash is kept.
    """
    if not 0 <= radius <= BITS:
        raise ValueError(f"radius must be between 0 and {BITS}")
    fingerprints = materialize(fingerprint_documents(docs, shingle_words))
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_hash")
    distinct_fingerprints = materialize_summary(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n_docs")
        )
    )
    components = connected_components(
        link_fingerprints(
            distinct_fingerprints,
            radius,
            choose_segments(distinct_fingerprints.count(), radius),
        )
    )

    def add_root(df: DataFrame) -> DataFrame:
        joined = join_lookup(
            df,
            components.withColumnRenamed("node", "fingerprint"),
            ["fingerprint"],
            "left",
        )
        return joined.withColumn("root", coalesce("parent", "fingerprint"))

    component_stats = (
        add_root(distinct_fingerprints)
        .groupBy("root")
        .agg(F.min("first").alias("first"), F.sum("n_docs").alias("n_docs"))
    )
    members = join_lookup(
        add_root(fingerprints),
        materialize_summary(component_stats.filter("n_docs > 1").drop("n_docs")),
        ["root"],
        "left",
    )
    canonical_key = coalesce("first", sort_key)
    return members.select(
        *fingerprints.columns,
        canonical_key.doc_id.alias("component_id"),
        (canonical_key == sort_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per component: the one marked ``kept`` by ``find_near_duplicates``."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, radius), once=True
    )
