"""Tests for exact deduplication against SQL and Python reference implementations."""

from collections import Counter

import pytest
from pyspark.sql.functions import crc32

from homelake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from homelake.llm.queries import EXACT_DUPLICATES_SQL, exact_copies
from homelake.operators import joins
from tests.comparing import assert_same_table, run_sql, values
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus


def reference_dedup(rows, choose) -> Counter:
    result = Counter()
    for doc_id, text, *_ in rows:
        group_ids = [row[0] for row in rows if (row[1] or "") == (text or "")]
        keep_id = choose(
            (candidate_id for candidate_id in group_ids if candidate_id is not None),
            default=None,
        )
        result[doc_id, keep_id, len(group_ids), doc_id == keep_id] += 1
    return result


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_table(
        exact_copies(spark, data_dir).toArrow(), run_sql(EXACT_DUPLICATES_SQL, data_dir)
    )


@pytest.mark.parametrize(
    "keep, choose, content_hash",
    [
        ("smallest", min, md5_bytes),
        ("largest", max, md5_bytes),
        ("smallest", min, lambda text: crc32(text) % 5),
    ],
)
def test_groups_edge_case_rows_by_exact_text_despite_hash_collisions(
    odd_docs, keep, choose, content_hash
):
    result = find_exact_duplicates(odd_docs, keep, content_hash=content_hash)
    assert Counter(
        values(result, "doc_id", "keep_id", "group_size", "kept")
    ) == reference_dedup(EDGE_CASE_ROWS, choose)


def test_texts_are_not_normalised(spark):
    assert all(
        values(
            find_exact_duplicates(
                make_corpus(spark, list(enumerate(["é", "e\u0301", "É", "é ", "é\n"])))
            ),
            "kept",
        )
    )


def test_keeps_one_row_per_text_and_preserves_columns(odd_docs, no_docs):
    deduplicated = drop_exact_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert values(deduplicated, "doc_id") == [
        None,
        -(2**63),
        1,
        3,
        4,
        5,
        6,
        8,
        8,
        9,
        2**63 - 1,
    ]
    assert drop_exact_duplicates(no_docs).collect() == []


def test_deduplicates_skewed_group_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'same', string(id)) AS text"
    )
    duplicates = find_exact_duplicates(docs).filter("group_size > 1")
    assert values(duplicates.groupBy("keep_id", "group_size").count()) == [
        (0, 10_000, 10_000)
    ]
    assert drop_exact_duplicates(docs).count() == 20_001
