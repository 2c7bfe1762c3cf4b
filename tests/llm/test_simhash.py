"""Tests for SimHash fingerprints, tiled comparison and connected components against brute-force references."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
import xxhash

from homelake.llm.components import EDGE_SCHEMA, connected_components
from homelake.llm.queries import near_copies
from homelake.llm.simhash import (
    choose_segments,
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
    link_fingerprints,
)
from homelake.operators.frames import create_local_df
from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, prose, split_words


def reference_simhash(text: str | None) -> int:
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [
        " ".join(words[k : k + 3]) for k in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    neighbours, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def pairs_within_hamming_distance(fingerprints: dict, radius: int) -> list:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def test_fingerprints_match_reference_for_edge_case_texts():
    for text in [
        *(row[1] or "" for row in EDGE_CASE_ROWS),
        "a b c d",
        "A b a B a b",
        "w " * 200_000,
    ]:
        assert fingerprint(text.encode(), 3) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    "radius, n_segments, tile_size",
    [(2, 1, 16), (2, 3, 4), (2, 16, 2), (3, 5, 100), (1, 2, 8)],
)
def test_tile_pruning_preserves_connected_components(
    spark, radius, n_segments, tile_size
):
    rng = Random(radius)
    unsigned = {0, 1, 2**63, 2**64 - 1, 2**64 - 4}
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(6):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            unsigned.add(value)
    fingerprints = {value - 2**64 * (value >> 63): value for value in unsigned}
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = link_fingerprints(fingerprints_df, radius, n_segments, tile_size).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, radius)
    )


def test_segment_count_grows_with_corpus_size():
    segment_counts = [choose_segments(10**power, 2) for power in range(2, 12)]
    assert (
        segment_counts == sorted(segment_counts)
        and segment_counts[0] == 1
        and segment_counts[-1] > 10
    )


def test_connected_components_resolves_chain_and_star_graphs_across_tasks(spark):
    nodes = Random(7).sample(range(-5000, 5000), 3000)
    edges = [
        *zip(nodes[:400], nodes[1:400]),
        *((nodes[400], node) for node in nodes[400:2000]),
    ]
    edges += [*zip(nodes[2000::2], nodes[2001::2])] * 2
    actual = connected_components(
        create_local_df(spark, edges, EDGE_SCHEMA), links_per_task=600
    ).collect()
    assert sorted(actual) == sorted(
        pair
        for pair in reference_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )


def test_edge_case_rows_deduplicate_to_one_document_per_component(odd_docs, no_docs):
    results = find_near_duplicates(odd_docs).collect()
    assert Counter(row.component_id for row in results if row.fingerprint == 0) == {
        1: 4
    }
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert values(deduped_df, "doc_id") == [
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        8,
        8,
        9,
        2**63 - 1,
    ]
    assert drop_near_duplicates(no_docs).collect() == []


def test_drops_near_duplicates_and_keeps_distinct_documents(spark):
    rows = [(k, f"{prose(0, 5000)} edit{k}") for k in range(10, 30)] + [
        (k, prose(k)) for k in range(1, 5)
    ]
    assert values(drop_near_duplicates(make_corpus(spark, rows)), "doc_id") == [
        1,
        2,
        3,
        4,
        10,
    ]


def test_near_duplicates_match_all_pairs_comparison_on_realistic_corpus(
    spark, data_dir, documents
):
    fingerprints = {row.doc_id: reference_simhash(row.text) for row in documents}
    components = reference_connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, 2)
    )
    assert values(near_copies(spark, data_dir)) == sorted(
        (k, f"{fingerprints[k]:016x}", components[k]) for k in fingerprints
    )
