"""Partition documents with a k-d tree into shards of nearly equal byte size, clustered by metadata."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DateType, NumericType, TimestampType

from homelake.llm.corpus import row_hash
from homelake.llm.expressions import SAMPLING_HASH_BITS, sampling_hash, text_or_empty
from homelake.llm.ranking import find_weighted_cutoffs
from homelake.operators.joins import join_lookup
from homelake.operators.numbering import number_rows
from homelake.session import materialize_summary, materialize

# A position on an axis packs a grid coordinate into the high bits and a text-hash tiebreaker into the low bits.
_TIE_BITS = 42
_GRID_MAX = 2 ** (SAMPLING_HASH_BITS - _TIE_BITS) - 1
# Duplicate texts are co-located up to this fraction of a shard; larger groups would skew shard sizes.
_MAX_GROUP_SHARE = 0.1
_ROWS_PER_BLOCK = 200_000
_BLOCKS_PER_PARTITION = 8


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int | None = None,
    n_shards: int | None = None,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``shard`` and ``slot``, plus the passthrough columns in ``carry``.

    A document's size is its text length in bytes plus one, so null text has size 1. Pass either ``target_bytes``, or
    ``n_shards`` to derive the target from the corpus size. Each node larger than the target is split along its widest
    dimension at the exact byte-weighted median, or proportionally off-centre if it spans an odd number of shards.
    The slot is a document's zero-based index within its shard, in a deterministic pseudorandom order.

    Numeric, date and timestamp dimensions are used directly, with nulls and infinities treated as the minimum. Other
    types are categorical and are hashed, including nulls. Widths are normalised to the range of the whole corpus.
    Ties are broken by text hash, so even a single source is split evenly. Duplicate texts share their minimum
    coordinates and their shard, unless they exceed 10% of a shard. With too few documents, some shards are empty.
    """
    if (
        (target_bytes is None) == (n_shards is None)
        or (target_bytes or n_shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and a positive value for either target_bytes or n_shards"
        )
    types = [field.dataType for field in docs.select(*dimensions).schema]
    axes = {
        f"x{k}": _coordinate(dimension, types[k])
        for k, dimension in enumerate(dimensions)
    }
    size = (octet_length(text_or_empty()).cast("bigint") + 1).alias("size")
    payload = struct(
        "doc_id", size, *(column.alias(name) for name, column in (carry or {}).items())
    )
    points = materialize(
        docs.select(
            payload.alias("row"),
            size.alias("weight"),
            xxhash64(text_or_empty()).alias("text_hash"),
            *(column.alias(name) for name, column in axes.items()),
        )
    )
    bounds = [array(F.min(name), F.max(name)) for name in axes]
    n_rows, n_bytes, *extents = points.agg(
        count("*"), coalesce(F.sum("weight"), lit(1)), *bounds
    ).first()
    n_shards = n_shards or ceil(n_bytes / target_bytes)

    nodes = _scale_to_grid(
        points, dict(zip(axes, extents)), _MAX_GROUP_SHARE * n_bytes / n_shards
    )
    nodes = nodes.withColumns({"shard": lit(0), "span": lit(n_shards)})
    for _ in range((n_shards - 1).bit_length()):
        nodes = _split_nodes(materialize_summary(nodes), len(axes))
    return _assign_slots(nodes.select("row", "shard", "tie"), n_rows, n_shards).select(
        "row.*", "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[Column | str],
    target_bytes: int | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Write the shards from ``shard_documents`` as ``shard=N`` Parquet partitions; return their ``n_docs`` and ``size``.

    ``path`` must not exist. All input columns are preserved, except that existing ``shard`` and ``slot`` columns are
    replaced. A large shard is written by multiple tasks; reading its files in name order yields rows in slot order.
    Rows with the same id and text are all written, using their lowest slot.
    """
    assignments = materialize_summary(
        shard_documents(
            docs, dimensions, target_bytes, n_shards, {"row_hash": row_hash()}
        )
    )
    slot_lookup = assignments.groupBy(
        struct("doc_id", "row_hash").alias("key"), "shard"
    ).agg(F.min("slot").alias("slot"))
    row = struct("*").dropFields("shard", "slot").alias("row")
    keyed_docs = docs.select(
        row,
        struct("doc_id", row_hash()).alias("key"),
        spark_partition_id().alias("origin"),
    )
    sorted_docs = join_lookup(
        keyed_docs, materialize_summary(slot_lookup), ["key"]
    ).orderBy("shard", "slot", "origin")
    sorted_docs.select("row.*", "slot", "shard").write.partitionBy("shard").parquet(
        path
    )
    return assignments.groupBy("shard").agg(
        count("*").alias("n_docs"), F.sum("size").alias("size")
    )


def _coordinate(dimension: Column | str, data_type: DataType) -> Column:
    value = col(dimension) if isinstance(dimension, str) else dimension
    if not isinstance(data_type, (NumericType, TimestampType, DateType)):
        return xxhash64(value).cast("double")
    numeric_value = (
        unix_date(value) if isinstance(data_type, DateType) else value
    ).cast("double")
    return when(F.abs(numeric_value) < float("inf"), numeric_value)


def _scale_to_grid(
    points: DataFrame, extents: Mapping[str, Sequence[float]], max_group_bytes: float
) -> DataFrame:
    """Scale coordinates to a grid ``point`` and assign the same ``tie`` to rows that must be co-located."""
    min_coordinates = [F.min(name).alias(f"shared_{name}") for name in extents]
    n_parts = F.ceil(F.sum("weight") / max_group_bytes).alias("n_parts")
    duplicate_groups = (
        points.groupBy("text_hash")
        .agg(count("*").alias("n"), n_parts, *min_coordinates)
        .filter("n > 1")
        .drop("n")
    )

    def scale_axis(name: str) -> Column:
        low, high = extents[name]
        if low == high:
            return lit(0).cast("bigint")
        value = coalesce(f"shared_{name}", name, lit(low))
        return floor((value / 2 - low / 2) / (high / 2 - low / 2) * _GRID_MAX)

    # Salt the tiebreaker of oversized groups so their rows stay adjacent but can still be split across shards.
    salt = when(
        col("n_parts") > 1, pmod(xxhash64("row.doc_id"), 64 * col("n_parts"))
    ).otherwise(0)
    tiebreaker = pmod(
        shiftrightunsigned("text_hash", 64 - _TIE_BITS) + salt, lit(2**_TIE_BITS)
    )
    joined = join_lookup(
        points, materialize_summary(duplicate_groups), ["text_hash"], "left"
    )
    return joined.select(
        "row",
        "weight",
        array(*map(scale_axis, extents)).alias("point"),
        tiebreaker.alias("tie"),
    )


def _split_nodes(nodes: DataFrame, n_dimensions: int) -> DataFrame:
    """Add one level to the k-d tree. Each node is identified by its first shard and covers ``span`` shards."""
    widths = array(
        *(F.max(col("point")[k]) - F.min(col("point")[k]) for k in range(n_dimensions))
    )
    splits = materialize_summary(
        nodes.filter("span > 1")
        .groupBy("shard", "span")
        .agg(widths.alias("widths"), F.sum("weight").alias("weight"))
        .selectExpr(
            "shard",
            "int(array_position(widths, array_max(widths))) AS axis",
            "weight / span * (span div 2) AS goal",
        )
    )
    with_positions = join_lookup(
        nodes, splits.drop("goal"), ["shard"], "left"
    ).withColumn(
        "position", expr(f"shiftleft(element_at(point, axis), {_TIE_BITS}) + tie")
    )
    with_cutoffs = join_lookup(
        with_positions,
        find_weighted_cutoffs(with_positions, splits, "shard"),
        ["shard"],
        "left",
    )
    return with_cutoffs.selectExpr(
        "row",
        "weight",
        "point",
        "tie",
        "int(if(position > cut, shard + span div 2, shard)) AS shard",
        "int(if(position <= cut, span div 2, span - span div 2)) AS span",
    )


def _assign_slots(leaves: DataFrame, n_rows: int, n_shards: int) -> DataFrame:
    n_partitions = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = ceil(
        max(n_rows / _ROWS_PER_BLOCK, _BLOCKS_PER_PARTITION * n_partitions) / n_shards
    )
    with_sort_key = leaves.withColumn("drawn", sampling_hash("row.doc_id", "tie"))
    with_blocks = with_sort_key.withColumn(
        "block", expr(f"drawn div {2**SAMPLING_HASH_BITS // n_blocks + 1}")
    )
    return number_rows(with_blocks, ["shard"], ["drawn", "row.doc_id"], "slot")
