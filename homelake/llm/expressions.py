"""Text and array column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    element_at,
    flatten,
    get,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
    zeroifnull,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SAMPLING_HASH_BITS = 62

_SCAN_BLOCK_SIZE = 256


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def sampling_hash(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom integer below ``2 ** SAMPLING_HASH_BITS``, stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 64 - SAMPLING_HASH_BITS)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), body)[0]


def total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, value: acc + value)


def running_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty array of integers.

    Appending to an array copies it, so the sums are computed within small blocks and then combined across blocks.
    """

    def scan(items: Column) -> Column:
        empty_array = array().cast("array<bigint>")
        return aggregate(
            items,
            empty_array,
            lambda acc, item: array_append(
                acc, zeroifnull(get(acc, size(acc) - 1)) + item
            ),
        )

    def scan_blocks(items: Column) -> Column:
        last_index = size(items) - 1

        def scan_block(start: Column) -> Column:
            return scan(
                transform(
                    sequence(start, least(start + _SCAN_BLOCK_SIZE - 1, last_index)),
                    lambda i: items[i],
                )
            )

        return transform(
            sequence(lit(0), last_index, lit(_SCAN_BLOCK_SIZE)), scan_block
        )

    def merge_blocks(blocks: Column) -> Column:
        def add_offsets(offsets: Column) -> Column:
            return transform(
                blocks,
                lambda block, i: transform(
                    block, lambda x: x + zeroifnull(get(offsets, i - 1))
                ),
            )

        return flatten(
            let(scan(transform(blocks, lambda sums: element_at(sums, -1))), add_offsets)
        )

    return let(let(values, scan_blocks), merge_blocks)
