"""Tests for k-d tree sharding: balance, locality, slot assignment and weighted median splits."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr

from homelake.llm.queries import kd_tree_shards
from homelake.llm.ranking import find_weighted_cutoffs
from homelake.llm.sharding import shard_documents, write_shards
from homelake.operators.frames import create_local_df
from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_ROWS, as_tuples
from tests.settings import session_settings


def read_shard_sizes(rows) -> Counter:
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_weighted_cutoffs_are_optimal(spark):
    rng = Random(3)
    rows = [
        (k % 4, rng.getrandbits(rng.choice([8, 20, 62])), rng.randrange(50))
        for k in range(20_000)
    ]
    targets = {0: 0.0, 1: 20_000.5, 2: 100_000.0, 3: 1e9}
    weighted_df = create_local_df(spark, rows, "g int, position bigint, weight bigint")
    cutoffs = dict(
        find_weighted_cutoffs(
            weighted_df,
            create_local_df(spark, targets.items(), "g int, goal double"),
            "g",
        ).collect()
    )
    for group, target in targets.items():
        cumulative_weights, total = {-1: 0}, 0
        for _, position, weight in sorted(row for row in rows if row[0] == group):
            cumulative_weights[position] = total = total + weight
        cutoff_weight = max(
            weight
            for position, weight in cumulative_weights.items()
            if position <= cutoffs[group]
        )
        assert abs(cutoff_weight - target) == min(
            abs(weight - target) for weight in cumulative_weights.values()
        )


def test_square_grid_is_split_into_quadrants(spark):
    coordinate_exprs = ["id % 20 AS x", "date_from_unix_date(int(id div 20)) AS y"]
    docs = spark.range(400).selectExpr(
        "id AS doc_id", "lpad(id, 9) AS text", *coordinate_exprs
    )
    extra_columns = {"quadrant": expr("2 * int(x >= 10) + int(unix_date(y) >= 10)")}
    sharded_df = shard_documents(
        docs, ["x", "y"], target_bytes=1000, carry=extra_columns
    )
    assert values(sharded_df.groupBy("shard", "quadrant").count()) == [
        (k, k, 100) for k in range(4)
    ]


def test_single_source_with_many_duplicates_is_sharded_evenly_and_deterministically(
    spark,
):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'same', string(id)) AS text", "'web' AS source"
    )
    assignments = shard_documents(docs, ["source"], n_shards=7).collect()
    sizes = read_shard_sizes(assignments)
    assert len(sizes) == 7 and max(sizes.values()) < 1.02 * min(sizes.values())
    with session_settings(spark, {"shuffle.partitions": "3"}):
        assert sorted(
            shard_documents(docs.repartition(5), ["source"], n_shards=7).collect()
        ) == sorted(assignments)


def test_all_edge_case_rows_are_assigned_to_shards(odd_docs, no_docs):
    dimensions = [
        "lang",
        "source",
        "doc_id",
        expr("if(doc_id = 4, double('nan'), NULL)"),
    ]
    assignments = shard_documents(odd_docs, dimensions, n_shards=20).collect()
    expected_sizes = Counter(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.size) for row in assignments) == expected_sizes
    assert set(read_shard_sizes(assignments)) <= set(range(20))
    assert shard_documents(no_docs, dimensions, n_shards=2).collect() == []
    with pytest.raises(ValueError, match="either"):
        shard_documents(odd_docs, dimensions)


def test_realistic_corpus_shards_are_balanced_and_colocate_duplicates(
    spark, data_dir, documents
):
    assignments = kd_tree_shards(spark, data_dir).collect()
    checksums = {row.doc_id: zlib.crc32(row.text.encode()) for row in documents}
    assert {row.doc_id: row.text_crc32 for row in assignments} == checksums
    sizes = read_shard_sizes(assignments)
    assert (
        sorted(sizes) == list(range(8))
        and max(sizes.values()) < 1.05 * sizes.total() / 8
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {row.text_crc32 for row in assignments}
    )


def test_shard_files_store_documents_in_slot_order(spark, tmp_path):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat(string(id), 1 + id % 7) AS text", "id % 5 AS year"
    )
    with session_settings(spark, {"adaptive.coalescePartitions.enabled": "false"}):
        summary = values(write_shards(docs, f"{tmp_path}/shards", ["year"], n_shards=2))
    assignments = shard_documents(docs, ["year"], n_shards=2).orderBy("slot").collect()
    assert [shard for shard, *_ in summary] == [0, 1]
    for shard, n_docs, size in summary:
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        written_rows = [
            row for file in files for row in pq.read_table(file).to_pylist()
        ]
        assert [row["doc_id"] for row in written_rows] == [
            row.doc_id for row in assignments if row.shard == shard
        ]
        assert [row["slot"] for row in written_rows] == list(range(n_docs))
        assert (
            len(files) > 1 and sum(len(row["text"]) + 1 for row in written_rows) == size
        )


def test_write_shards_preserves_edge_case_rows_and_rejects_existing_path(
    spark, odd_docs, no_docs, tmp_path
):
    write_shards(odd_docs, f"{tmp_path}/odd", ["lang", "source"], n_shards=2)
    written_df = spark.read.parquet(f"{tmp_path}/odd")
    assert as_tuples(written_df) == as_tuples(odd_docs) and sorted(
        written_df.columns
    ) == sorted(odd_docs.columns)
    assert (
        write_shards(no_docs, f"{tmp_path}/none", ["lang"], n_shards=1).collect() == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(no_docs, f"{tmp_path}/odd", ["lang"], n_shards=1)
