"""Filter documents using decisions computed on narrow tables, and select size-limited samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, xxhash64

from homelake.llm.expressions import SAMPLING_HASH_BITS, text_or_empty
from homelake.operators.joins import join_lookup
from homelake.session import materialize_summary


def row_hash(hash_columns: Sequence[str] = ()) -> Column:
    """Hash the text and ``hash_columns`` to distinguish rows with null or duplicate ids."""
    return xxhash64(
        text_or_empty(), *(struct(isnull(name), name) for name in hash_columns)
    ).alias("row_hash")


def filter_kept_documents(
    docs: DataFrame,
    decisions: DataFrame,
    hash_columns: Sequence[str] = (),
    once: bool = False,
) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``decisions``, joined on ``doc_id`` and ``row_hash(hash_columns)``.

    If ``once`` is set, rows with the same id and text are deduplicated. Only keys to drop or deduplicate are joined,
    so the texts are not shuffled as long as those keys are few enough to broadcast.
    """
    key_counts = decisions.groupBy(
        struct("doc_id", "row_hash").alias("key"), "kept"
    ).count()
    flagged_keys = materialize_summary(
        key_counts.filter(~col("kept") | (lit(once) & (col("count") > 1))).drop("count")
    )
    # Wrap each document in a struct to avoid column name collisions.
    keyed_docs = docs.select(
        struct("*").alias("row"), struct("doc_id", row_hash(hash_columns)).alias("key")
    )
    joined = join_lookup(keyed_docs, flagged_keys, ["key"], "left")
    kept_docs = joined.filter("kept IS NULL")
    if once and not flagged_keys.filter("kept").isEmpty():
        kept_docs = kept_docs.union(joined.filter("kept").dropDuplicates(["key"]))
    return kept_docs.select("row.*")


def sample_condition(df: DataFrame, sample_hash: Column, max_rows: int) -> Column:
    """Return a predicate selecting up to ``max_rows`` rows with the lowest ``sample_hash``, a ``sampling_hash`` column."""
    n_rows = df.count()
    if n_rows <= max_rows:
        return lit(True)
    # Pre-filter so that tasks do not each send a full set of top-N rows to the single task that merges them.
    upper_bound = min(
        2**SAMPLING_HASH_BITS, 2**SAMPLING_HASH_BITS * (2 * max_rows + 100) // n_rows
    )
    lowest_hashes = (
        df.select(sample_hash.alias("drawn"))
        .filter(col("drawn") < upper_bound)
        .orderBy("drawn")
        .limit(max_rows + 1)
    )
    n_hashes, max_hash = lowest_hashes.agg(count("*"), F.max("drawn")).first()
    return sample_hash < (max_hash if n_hashes > max_rows else upper_bound)
