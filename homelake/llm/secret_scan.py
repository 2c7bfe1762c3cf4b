"""Detect credentials in text using known regex patterns and a token randomness model.

Two character-level Markov chains are trained on labelled tokens: one on random strings and one on ordinary words and
identifiers. A token is flagged when its log-likelihood ratio reaches a threshold, which detects keys in unknown
formats without flagging every long name or path.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import log
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    elt,
    explode,
    expr,
    initcap,
    length,
    lit,
    lower,
    position,
    regexp_extract_all,
    repeat,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    stack,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from homelake.llm.corpus import sample_condition
from homelake.llm.expressions import sampling_hash, let, running_sums, text_or_empty

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_=-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
RANDOM_KIND = "random"

_TOKEN_CHARACTER = f"[{re.escape(ALPHABET)}]"
# State 0 represents both the start of a token and any character outside the alphabet.
_N_STATES = len(ALPHABET) + 1
_CLASS_BY_STATE = [
    0,
    *(class_id for class_id, chars in enumerate(CHARACTER_CLASSES, 1) for _ in chars),
]
_SMOOTHING = 0.5
_SPANS_TYPE = (
    "array<struct<start: bigint, rank: int, kind: string, end: bigint, secret: string>>"
)


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. Capture ``group`` holds the secret and must have at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)


def _fold_transitions(
    token: Column, fold: Callable[[Column, Callable[[Column], Column]], Column]
) -> Column:
    """Call ``fold`` with the token's positions and a function mapping a position to its incoming transition index."""

    def fold_bytes(token_bytes: Column) -> Column:
        def state_at(pos: Column) -> Column:
            return position(
                token_bytes.substr(pos, lit(1)).cast("string"), lit(ALPHABET)
            )

        return fold(
            sequence(lit(2), length(token_bytes)),
            lambda pos: state_at(pos - 1) * _N_STATES + state_at(pos),
        )

    # Casting to binary gives constant-time indexing and avoids splitting the token into millions of strings.
    return let(concat(lit(" "), token).cast("binary"), fold_bytes)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-probability ratios (random vs. ordinary strings) for each character transition."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        def sum_log_ratios(ratios: Column) -> Column:
            return _fold_transitions(
                token,
                lambda positions, index_at: aggregate(
                    positions, lit(0.0), lambda acc, pos: acc + ratios[index_at(pos)]
                ),
            )

        return let(
            expr(f"array({', '.join(f'{ratio:.4f}D' for ratio in self.log_ratios)})"),
            sum_log_ratios,
        )


def train_randomness_model(
    samples: DataFrame, back_off: float = 0.25
) -> RandomnessModel:
    """Fit both Markov chains on ``token`` and ``is_random`` rows, skipping nulls and empty tokens.

    A ``back_off`` fraction of each count is redistributed across its character class, so a bigram that happens to be
    missing from the samples is not treated as proof of randomness.

    If either label has no samples, return a neutral model that flags no token as random.
    """
    valid_samples = samples.filter("token <> '' AND is_random IS NOT NULL")
    transitions = valid_samples.select(
        "is_random", explode(_fold_transitions(col("token"), transform)).alias("step")
    )
    counts = {
        (row.is_random, row.step): row["count"]
        for row in transitions.groupBy("is_random", "step").count().collect()
    }
    if len({is_random for is_random, _ in counts}) < 2:
        return RandomnessModel((0.0,) * _N_STATES**2)

    def iter_log_probs(is_random: bool) -> Iterator[float]:
        for state in range(_N_STATES):
            row = [
                counts.get((is_random, state * _N_STATES + next_state), 0) + _SMOOTHING
                for next_state in range(_N_STATES)
            ]
            class_means = {
                class_id: fmean(
                    n for n, k in zip(row, _CLASS_BY_STATE) if k == class_id
                )
                for class_id in set(_CLASS_BY_STATE)
            }
            for count, class_id in zip(row, _CLASS_BY_STATE):
                yield log(
                    ((1 - back_off) * count + back_off * class_means[class_id])
                    / sum(row)
                )

    return RandomnessModel(
        tuple(a - b for a, b in zip(iter_log_probs(True), iter_log_probs(False)))
    )


def label_samples(docs: DataFrame, max_docs: int = 1000) -> DataFrame:
    """Generate labelled training tokens from the full text of at most ``max_docs`` unlabelled documents.

    Ordinary tokens are corpus words, identifiers built from adjacent words in common naming styles, placeholders and
    decimal numbers. Random tokens are cryptographic hashes in common key encodings.
    """
    sampled_docs = docs.filter(
        sample_condition(docs, sampling_hash("doc_id"), max_docs)
    )
    word_pairs = regexp_extract_all(
        text_or_empty(), lit("(?<![A-Za-z0-9])[A-Za-z]++ [A-Za-z]++(?![0-9])"), 0
    )
    distinct_pairs = sampled_docs.select(explode(word_pairs).alias("pair")).distinct()

    def join_words(pair: Column, separator: str) -> Column:
        return replace(pair, lit(" "), lit(separator))

    lower_pair = lower("pair")
    pair_hash = sampling_hash("pair")
    suffix = (pair_hash % 3000).cast("string")
    ordinary_variants = [
        substring_index("pair", " ", 1),
        join_words(lower_pair, ""),
        join_words(lower_pair, "_"),
        join_words(lower_pair, "-"),
        join_words(initcap("pair"), ""),
        join_words(upper("pair"), "_"),
        concat(lit("/"), join_words(col("pair"), "/"), lit("/"), suffix, lit("/")),
        concat(
            join_words(lower_pair, "_"),
            substr(lit("_-"), pair_hash % 3 + 1, lit(1)),
            suffix,
        ),
        repeat(substr(lit("xX0=-_"), pair_hash % 6 + 1, lit(1)), 4),
        concat_ws("-", pair_hash.cast("string"), suffix),
    ]
    digest = sha2("pair", 256)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/=", "")
    random_variants = [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/=", "-_"),
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    ]

    def choose_variant(variants: Sequence[Column]) -> Column:
        return elt(
            (sampling_hash("pair", lit(len(variants))) % len(variants) + 1).cast("int"),
            *variants,
        )

    labelled_tokens = stack(
        lit(2),
        choose_variant(ordinary_variants),
        lit(False),
        choose_variant(random_variants),
        lit(True),
    )
    return distinct_pairs.select(labelled_tokens.alias("token", "is_random"))


def _find_match_spans(text: Column, pattern: SecretPattern, rank: int) -> Column:
    """Return the leftmost non-overlapping match spans. End offsets are cumulative sums of gap and match lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = split(text, pattern.regex)
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + zeroifnull(length(match))
        )
        secrets = (
            regexp_extract_all(text, lit(pattern.regex), pattern.group)
            if pattern.group
            else matches
        )

        def build_span(k: Column, end: Column, secret: Column) -> Column:
            return struct(
                end - length(matches[k]), lit(rank), lit(pattern.kind), end, secret
            )

        spans = let(
            running_sums(lengths),
            lambda ends: transform(
                secrets, lambda secret, k: build_span(k, ends[k], secret)
            ),
        )
        return when(size(matches) > 0, spans.cast(_SPANS_TYPE)).otherwise(
            array().cast(_SPANS_TYPE)
        )

    candidate_spans = let(
        regexp_extract_all(text, lit(pattern.regex), 0), locate_matches
    )
    return F.filter(
        candidate_spans, lambda span: length(span.secret) >= pattern.min_length
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    patterns: Sequence[SecretPattern] = PATTERNS,
    min_token_length: int = 16,
    min_log_ratio: float = 10.0,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end`` and ``secret`` structs.

    A span covers the full match, including the key name in an assignment. Offsets are zero-based code points with an
    exclusive end. A run of at least ``min_token_length`` characters from ``ALPHABET`` is reported as ``random`` if
    its log-likelihood ratio is at least ``min_log_ratio``. Each kind is detected independently, so spans may overlap.
    Spans are sorted by start offset, then by the order of ``patterns``, with ``random`` last.

    Null or empty text produces no spans. Each row is scanned independently, in time linear in its length.
    """
    text = text_or_empty()
    pattern_spans = [
        _find_match_spans(text, pattern, rank) for rank, pattern in enumerate(patterns)
    ]
    token_spans = _find_match_spans(
        text,
        SecretPattern(RANDOM_KIND, f"{_TOKEN_CHARACTER}{{{min_token_length},}}"),
        len(patterns),
    )
    random_spans = F.filter(
        token_spans,
        lambda span: model.log_likelihood_ratio(span.secret) >= min_log_ratio,
    )
    sorted_spans = sort_array(concat(*pattern_spans, random_spans))

    def drop_rank(span: Column) -> Column:
        return struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "secret"))
        )

    return docs.select("doc_id", transform(sorted_spans, drop_rank).alias("spans"))
