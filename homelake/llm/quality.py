"""Quality rules with adaptive thresholds per language and source.

A symbol ratio that is high for prose is normal for code, and German words are longer than English ones, so no rule has
a fixed threshold. Each metric gets a quantile sketch per group, and a document fails a rule if it lies far outside its
group's interquartile range (IQR). Unlike a percentile cutoff, this removes nothing from a clean source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    max_by,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from homelake.llm import sketches
from homelake.llm.corpus import filter_kept_documents, row_hash
from homelake.llm.expressions import (
    WORD_PATTERN,
    let,
    text_or_empty,
    total,
    split_words,
)
from homelake.operators.joins import join_lookup
from homelake.session import materialize_summary, materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """An outlier check on the ratio of two ``text_counts`` fields. Flags high values, and low ones if ``two_sided``.

    ``min_spread`` is a lower bound on the IQR. Without it, a group in which most documents contain no symbols
    would reject every document that contains one.
    """

    name: str
    part: str
    whole: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return col(self.part) / greatest(self.whole, lit(1))


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.7, two_sided=True),
    Rule("symbols", "n_symbols", "word_chars", 0.015),
    Rule("capitals", "n_capitals", "word_chars", 0.08),
    Rule("non_letters", "n_non_letters", "word_chars", 0.12),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    Rule("stutter", "n_stutters", "n_words", 0.07),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Configuration for quality filtering.

    A document fails the base check if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them in repeated passages. The remaining documents are grouped on the ``by`` columns and must lie within ``reach``
    IQRs of their group's quartiles. A group with fewer than ``min_group_docs`` such documents falls back to the merged
    sketch of the nearest parent group with enough: by default its language, then the whole corpus.
    """

    rules: Sequence[Rule] = RULES
    by: Sequence[str] = ("lang", "source")
    reach: float = 3.0
    min_group_docs: int = 30
    min_words: int = 20
    max_repeat_percent: int = 30


def _window_hashes(words: Column) -> Column:
    """Hash the sliding window starting at each word by combining the hashes of its two halves."""

    def double_window(half_hashes: Column, width: int) -> Column:
        return let(
            half_hashes,
            lambda items: transform(
                items, lambda item, i: xxhash64(item, get(items, i + width))
            ),
        )

    return reduce(
        double_window,
        (2**power for power in range(WINDOW_WORDS.bit_length() - 1)),
        words,
    )


def _filter_duplicate_keys(
    starts: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the elements of ``starts`` whose key occurs more than once."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: item.key.isin(
                get(ordered, i - 1).key, get(ordered, i + 1).key
            ),
        )

    keyed = transform(
        starts, lambda start: struct(key_fn(start).alias("key"), start.alias("start"))
    )
    return let(sort_array(keyed), keep_adjacent_duplicates).start


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once, including its first occurrence.

    Hashes rule out nearly all windows; the remaining candidates are compared word for word.
    """

    def get_window_text(start: Column) -> Column:
        return concat_ws(" ", *(get(words, start + i) for i in range(WINDOW_WORDS)))

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        candidates = _filter_duplicate_keys(
            sequence(lit(0), size(words) - WINDOW_WORDS), lambda start: hashes[start]
        )
        repeated_starts = sort_array(
            _filter_duplicate_keys(candidates, get_window_text)
        )
        return when(
            size(array_distinct(hashes)) < size(hashes),
            let(repeated_starts, count_covered_words),
        ).otherwise(0)

    return when(
        size(words) > WINDOW_WORDS, let(_window_hashes(words), count_from_hashes)
    ).otherwise(0)


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the rules. Characters are code points; blank lines are ignored."""

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": length(regexp_replace(text, r"[\p{L}\s\p{M}]+", "")),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def compute_quality_metrics(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each document's ``doc_id``, ``row_hash``, ``scope`` (its ``by`` values), counts and ``base_failed``."""
    scope = array(*(col(name).cast("string") for name in policy.by)).cast(
        "array<string>"
    )
    doc_counts = docs.select(
        "doc_id",
        row_hash(policy.by),
        scope.alias("scope"),
        text_counts(text_or_empty()).alias("n"),
    )
    base_failed_sql = f"n_words < {policy.min_words} OR 100 * n_repeat_words > {policy.max_repeat_percent} * n_words"
    return doc_counts.select("doc_id", "row_hash", "scope", "n.*").withColumn(
        "base_failed", expr(base_failed_sql)
    )


def build_metric_sketches(
    metrics: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Build a quantile sketch per ``scope`` and ``rule``. Sketches from separate batches can be stored and unioned."""
    values = posexplode(array(*(rule.value() for rule in policy.rules))).alias(
        "rule", "value"
    )
    return sketches.build_quantile_sketch(
        metrics.filter("NOT base_failed").select("scope", values),
        ["scope", "rule"],
        "value",
    )


def compute_thresholds(
    metric_sketches: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute ``fences`` for each ``scope``: the ``low`` and ``high`` threshold of each rule, in rule order."""
    metric_sketches = materialize_summary(metric_sketches)
    prefixes = explode(
        array(*(F.slice("scope", 1, depth) for depth in range(len(policy.by) + 1)))
    )
    merged = sketches.merge(
        metric_sketches.withColumn("wider", prefixes), ["wider", "rule"]
    )
    quartiles = sketches.estimate_quantiles(
        merged, ["wider", "rule"], {"q1": 0.25, "q3": 0.75}
    )

    min_spread = lit([float(rule.min_spread) for rule in policy.rules])[col("rule")]
    two_sided = lit([rule.two_sided for rule in policy.rules])[col("rule")]
    margin = policy.reach * greatest(col("q3") - col("q1"), min_spread)
    low = when(two_sided, col("q1") - margin).otherwise(0.0)
    high = col("q3") + margin
    thresholds = (
        quartiles.filter(f"n_values >= {policy.min_group_docs} OR size(wider) = 0")
        .groupBy("wider")
        .agg(
            sort_array(
                collect_list(struct("rule", low.alias("low"), high.alias("high")))
            ).alias("fences")
        )
    )
    candidate_scopes = (
        metric_sketches.select("scope").distinct().withColumn("wider", prefixes)
    )
    candidate_thresholds = join_lookup(
        candidate_scopes, materialize_summary(thresholds), ["wider"]
    )
    return candidate_thresholds.groupBy("scope").agg(
        max_by("fences", size("wider")).alias("fences")
    )


def assess_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each row's ``compute_quality_metrics`` columns, the names of its ``failed_rules``, and a ``kept`` flag.

    A null or empty text has no words and fails the base check. A null language or source forms its own group.
    Duplicate rows are counted individually, and a value exactly on a threshold passes.
    """
    metrics = materialize(compute_quality_metrics(docs, policy))
    thresholds = materialize_summary(
        compute_thresholds(build_metric_sketches(metrics, policy), policy)
    )
    violations = (
        when(
            ~rule.value().between(col("fences")[i].low, col("fences")[i].high),
            rule.name,
        )
        for i, rule in enumerate(policy.rules)
    )
    return (
        join_lookup(metrics, thresholds, ["scope"], "left")
        .select(
            *metrics.columns, array_compact(array(*violations)).alias("failed_rules")
        )
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, preserving duplicates."""
    return filter_kept_documents(docs, assess_quality(docs, policy), policy.by)
