"""Small corpora. All texts are made up for the tests."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from homelake.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row key count kept size hash row_hash keep_id salt n_pieces weight position cut shard slot block score
    fingerprint component_id scope n n_words spans start length offset part chunk payload whole_epochs""".split()

_SYLLABLES = "ka lo mi nur es ta vé ri on sha pel ün do fa".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int = 80) -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + (".\n" if k % 25 == 24 else " ") for k, word in enumerate(words)
    ).strip()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    edge_case_columns = [
        lit(1).alias("a.b c"),
        create_map(lit("k"), lit(1)).alias("tags"),
    ]
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS),
        *edge_case_columns,
    )


def make_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` tuples, optionally followed by language and source."""
    return create_local_df(
        spark, [(*row, *("en", "web")[len(row) - 2 :]) for row in rows], DOCUMENT_SCHEMA
    )


def as_tuples(docs: DataFrame) -> list[tuple]:
    return sorted(
        map(tuple, docs.select("doc_id", "text", "lang", "source").collect()), key=repr
    )


EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, None),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "one", "en", "web"),
    (5, "Two\u00a0WÖRDS 😀\x00 end\x1c\x85", None, "web"),
    (6, prose(6), "en", "web"),
    (6, prose(6), "en", "web"),
    (7, prose(6), "fr", "books"),
    (8, prose(8), "en", "books"),
    (8, prose(9), "en", "books"),
    (None, prose(10), "en", "web"),
    (None, prose(8), None, None),
    (None, None, None, None),
    (-(2**63), prose(11), "en", ""),
    (2**63 - 1, prose(12, 150_000), "en", "web"),
    (9, "x" * 300_000, "en", "web"),
]
