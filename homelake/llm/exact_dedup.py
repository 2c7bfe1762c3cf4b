"""Exact deduplication: group by a 128-bit hash of the text, then compare the bytes within each group."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, md5, struct, unhex

from homelake.llm.corpus import filter_kept_documents, row_hash
from homelake.llm.expressions import text_or_empty
from homelake.operators.joins import join_lookup, join_salted
from homelake.session import materialize_summary, materialize

KeepStrategy = Literal["smallest", "largest"]


def md5_bytes(content: Column) -> Column:
    return unhex(md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    extra_columns: Mapping[str, Column] | None = None,
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``row_hash`` and ``extra_columns`` for each row.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps the row with the smallest
    or largest id, depending on ``keep``. A null id is kept only if its group has no non-null id. Rows with the same
    id and text are counted individually and get the same ``kept`` value.

    Only texts that share their hash with another row are compared, and partial aggregation emits one copy of each
    per task, so even a text that occurs a billion times does not skew the shuffle.
    """
    keep_agg = {"smallest": F.min, "largest": F.max}[keep]
    passthrough = struct(
        row_hash(),
        *(column.alias(name) for name, column in (extra_columns or {}).items()),
    )
    texts = docs.select(
        "doc_id",
        passthrough.alias("more"),
        text_or_empty().cast("binary").alias("content"),
    )
    texts = texts.withColumn("hash", content_hash(col("content")))

    def find_duplicate_hashes(df: DataFrame) -> DataFrame:
        return materialize_summary(df.groupBy("hash").count().filter("count > 1"))

    def group_by_content(df: DataFrame) -> DataFrame:
        return df.groupBy("hash", "content").agg(
            keep_agg("doc_id").alias("keep_id"), count("*").alias("group_size")
        )

    doc_hashes = materialize(texts.drop("content"))
    candidates = join_lookup(
        texts, find_duplicate_hashes(doc_hashes), ["hash"], "left_semi"
    )
    groups = materialize_summary(group_by_content(candidates).drop("content"))
    collisions = find_duplicate_hashes(groups)
    if collisions.isEmpty():
        members = join_lookup(doc_hashes, groups, ["hash"], "left")
    else:
        # Resolve hash collisions by joining the affected rows on their content as well.
        non_colliding = (
            join_lookup(doc_hashes, collisions, ["hash"], "left")
            .filter("count IS NULL")
            .drop("count")
        )
        colliding = join_lookup(texts, collisions, ["hash"], "left_semi")
        resolved = join_salted(
            colliding, group_by_content(colliding), ["hash", "content"]
        ).drop("content")
        members = join_lookup(non_colliding, groups, ["hash"], "left").unionByName(
            resolved
        )
    return members.selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "doc_id <=> coalesce(keep_id, doc_id) AS kept",
        "more.*",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per distinct text, as selected by ``find_exact_duplicates``."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, keep), once=True)
