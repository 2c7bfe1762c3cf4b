"""Queries that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    concat_ws,
    crc32,
    log1p,
    octet_length,
    sha2,
    size,
    transform,
)

from homelake.llm import (
    chat,
    exact_dedup,
    quality,
    recipe,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    warc,
)
from homelake.llm.expressions import text_or_empty
from homelake.session import new_scratch_path
from homelake.sources.registers import Register
from homelake.sources.storage import escape_glob

CONVERSATIONS = Register(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
LABELS = Register("labels", "doc_id bigint, toxic int")
PAGES = Register("pages", "page_id bigint, url string, html string")

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with all its columns."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/documents.parquet")


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles at minimum cost and render it as ChatML."""
    return chat.repair_conversations(CONVERSATIONS.read(spark, data_dir))


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens and return each piece with its position."""
    return recipe.packed_pieces(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained with a third of the documents held out.

    Training uses only the positive (confirmed toxic) labels. The other labels are used to estimate the class prior.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    labels = LABELS.read(spark, data_dir).filter(~is_held_out)
    is_toxic = col("toxic").cast("int") == 1
    prior = labels.agg(avg(is_toxic.cast("int"))).first()[0] or 0.0
    model = toxicity.train_classifier(
        docs.filter(~is_held_out), labels.filter(is_toxic), prior
    )
    predicted = (col("score") >= recipe.TOXIC_SCORE).cast("int")
    scored = toxicity.score_documents(docs, model)
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the id retained from its group of exact duplicates."""
    digest = {"text_sha256": sha2(text_or_empty(), 256)}
    return exact_dedup.find_exact_duplicates(
        read_documents(spark, data_dir), recipe.DEDUP_KEEP_STRATEGY, digest
    ).drop("row_hash")


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in eight shards of nearly equal byte size, split by language, source and length."""
    text = text_or_empty()
    dimensions = ["lang", "source", log1p(octet_length(text))]
    assignments = sharding.shard_documents(
        read_documents(spark, data_dir),
        dimensions,
        n_shards=recipe.N_SHARDS,
        carry={"text_crc32": crc32(text)},
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to Zstandard WARC archives, then read them back and return an index of the records."""
    archive_dir = out_dir or new_scratch_path(spark, "archives")
    warc.write_archives(
        PAGES.read(spark, data_dir), archive_dir, recipe.MIN_REVISIT_BYTES
    )
    index = warc.index_records(warc.read_archives(spark, archive_dir))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix whose source weights cycle through 5, 2 and 1."""
    return recipe.source_mix(read_documents(spark, data_dir)).ledger()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed = quality.assess_quality(read_documents(spark, data_dir))
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return assessed.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of those matching known patterns."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    docs = read_documents(spark, data_dir)
    model = secret_scan.train_randomness_model(secret_scan.label_samples(docs))
    known_kinds = [pattern.kind for pattern in secret_scan.PATTERNS]
    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    components = simhash.find_near_duplicates(
        read_documents(spark, data_dir), recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
