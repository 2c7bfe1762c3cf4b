"""Corpus pipeline from raw documents to packed training sequences: filter, deduplicate, mix sources and pack.

Each stage consumes the full output of the previous one. All but the last return rows of the documents table, with
extra columns passed through. Null and empty texts fail the quality rules, a null language or source forms its own
group, duplicate rows are removed by exact deduplication, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homelake.llm import recipe
from homelake.llm.exact_dedup import drop_exact_duplicates
from homelake.llm.quality import drop_low_quality
from homelake.llm.queries import read_documents
from homelake.llm.simhash import drop_near_duplicates
from homelake.session import new_scratch_path
from homelake.sources.storage import escape_glob


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules for their language and source."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, recipe.DEDUP_KEEP_STRATEGY)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix. Each document appears zero to three times and keeps its id."""
    return recipe.source_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed pieces and their sequence positions. ``row_no`` distinguishes repeats of a document."""
    return recipe.packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to a new Parquet directory under ``out_dir``, which the next stage reads. ``out_dir`` defaults
    to a path in the session's shared scratch space.
    """
    base_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(escape_glob(f"{base_dir}/{name}"))
    return docs
