"""Joins that avoid the row explosion and hot-key skew of a naive implementation.

Spark's built-in skew handling relies on compressed sizes, so it misses the worst hot keys: many identical rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType

from homelake.operators.frames import create_local_df

MAX_BROADCAST_BYTES = 64 * 2**20

# Salt buckets are hash-partitioned, so they must be small relative to a shuffle partition to balance the load.
_SALT_BUCKETS_PER_PARTITION = 16
# Fraction of rows sampled to estimate key frequencies.
_SAMPLE_FRACTION = 0.01
# Key counts at or below this in the sample may be sampling noise.
_SAMPLING_NOISE_MARGIN = 10


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df``: 8 bytes per row and per field, plus all variable-length values."""
    variable_length_cols = (
        field.name
        for field in df.schema
        if not isinstance(field.dataType, (NumericType, DateType))
    )
    size_exprs = [
        f"{8 * (len(df.columns) + 1)}L",
        *(
            f"coalesce(octet_length(string({name})), 0)"
            for name in variable_length_cols
        ),
    ]
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def join_lookup(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, broadcasting ``lookup_df`` if it is small enough and using ``join_salted`` otherwise.

    The size estimate scans ``lookup_df``, so materialize it first if it is expensive to compute.
    """
    if estimate_size_in_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return facts_df.join(broadcast(lookup_df), list(keys), how)
    return join_salted(facts_df, lookup_df, keys, how)


def anti_join_lookup(
    facts_df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``facts_df`` whose ``keys`` have no match in ``excluded_df``, using ``join_lookup``."""
    return join_lookup(facts_df, excluded_df.select(*keys), keys, "left_anti").select(
        *facts_df.columns
    )


def join_salted(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join on ``keys`` and ``condition``, salting the hot keys of ``facts_df``.

    Rows of ``lookup_df`` are replicated to every salt bucket of their key, so the result matches a plain join. Join
    keys must have the same types on both sides. Passing a unique column as ``row_id`` makes hot-key detection cheaper.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied rows")
    join_keys = list(keys)
    if hot_keys := _find_hot_keys(facts_df, keys, row_id):
        hot_keys_df = broadcast(
            create_local_df(
                facts_df.sparkSession, hot_keys, "key_hash bigint, n_pieces bigint"
            )
        )

        def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
            with_bucket_counts_df = df.withColumn("key_hash", xxhash64(*keys)).join(
                hot_keys_df, "key_hash", "left"
            )
            return with_bucket_counts_df.fillna({"n_pieces": 1}).selectExpr(
                *df.columns, f"{salt_sql} AS salt"
            )

        # Unlike a random salt, a row's id and input partition stay the same when a task is retried.
        facts_df = add_salt(
            facts_df, f"pmod(xxhash64({row_id or 'spark_partition_id()'}), n_pieces)"
        )
        lookup_df = add_salt(lookup_df, "explode(sequence(0, n_pieces - 1))")
        join_keys.append("salt")

    lookup_aliases = {key: f"lookup_{key}" for key in join_keys}
    conditions = [col(key) == col(alias) for key, alias in lookup_aliases.items()]
    # Size estimates ignore exploded rows, so without the hint Spark might broadcast a large table.
    hinted_lookup_df = lookup_df.withColumnsRenamed(lookup_aliases).hint("merge")
    joined_df = facts_df.join(
        hinted_lookup_df,
        conditions if condition is None else [*conditions, condition],
        how,
    )
    return joined_df.drop("salt", *lookup_aliases.values())


def has_hot_key(
    facts_df: DataFrame, keys: Sequence[str], row_id: str | None = None
) -> Column:
    """Return a predicate matching rows whose key is a hot key of ``facts_df`` that ``join_salted`` would salt."""
    return xxhash64(*keys).isin(
        [key_hash for key_hash, _ in _find_hot_keys(facts_df, keys, row_id)]
    )


def _find_hot_keys(
    facts_df: DataFrame, keys: Sequence[str], row_id: str | None
) -> list[tuple[int, int]]:
    """Return the hash and salt bucket count of each key that is too large for a single bucket.

    The number of hot keys is therefore bounded by the total bucket count, regardless of the size of ``facts_df``.
    The estimate only affects partitioning: a poor one hurts performance but not correctness.
    """
    if row_id:
        # Spark applies a filter on a stored id before computing other columns, but a random sample only afterwards.
        sample_df = facts_df.filter(
            shiftrightunsigned(xxhash64(row_id), 1) < int(_SAMPLE_FRACTION * 2**63)
        )
    else:
        sample_df = facts_df.sample(_SAMPLE_FRACTION, seed=0)
    total_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        facts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # The rollup's grand total sorts first.
    key_counts_df = (
        sample_df.select(xxhash64(*keys).alias("key_hash"))
        .rollup("key_hash")
        .agg(count("*").alias("n"))
    )
    top_counts = key_counts_df.orderBy(desc("n"), "key_hash").take(total_buckets)
    bucket_counts = (
        (row.key_hash, ceil(row.n / top_counts[0].n * total_buckets))
        for row in top_counts[1:]
        if row.n > _SAMPLING_NOISE_MARGIN
    )
    return [
        (key_hash, n_buckets) for key_hash, n_buckets in bucket_counts if n_buckets > 1
    ]


def join_point_in_time(
    facts_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    day: str,
    block_days: int,
    row_id: str | None = None,
) -> DataFrame:
    """Left-join each fact to the row of ``intervals_df`` that matches its keys and is valid on its ``day``.

    ``intervals_df`` has inclusive ``valid_from`` and ``valid_to`` dates, and a key's intervals must not overlap.
    Dates are bucketed into blocks and each interval is replicated to every block it overlaps. This turns the range
    join into an equi-join in which a fact is compared with at most ``block_days`` intervals.
    """

    def build_block_sql(column: str) -> str:
        return f"floor(unix_date({column}) / {block_days})"

    interval_blocks_df = intervals_df.selectExpr(
        "*",
        f"explode(sequence({build_block_sql('valid_from')}, {build_block_sql('valid_to')})) AS block",
    )
    fact_blocks_df = facts_df.selectExpr("*", f"{build_block_sql(day)} AS block")
    is_in_interval = expr(f"{day} BETWEEN valid_from AND valid_to")
    joined_df = join_salted(
        fact_blocks_df,
        interval_blocks_df,
        [*keys, "block"],
        "left",
        is_in_interval,
        row_id,
    )
    return joined_df.drop("block", "valid_from", "valid_to")
