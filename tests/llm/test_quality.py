"""Tests for quality metrics (against brute force), sketches (against exact quantiles) and adaptive thresholds."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from homelake.llm import sketches
from homelake.llm.quality import (
    assess_quality,
    drop_low_quality,
    compute_quality_metrics,
)
from homelake.llm.queries import quality_verdicts
from homelake.operators.frames import create_local_df
from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_ROWS, as_tuples, make_corpus, prose, split_words

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id, text, *_) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            k + j
            for k, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_quality_metrics_match_brute_force(spark):
    rng = Random(2)
    separators = [" ", " ", " ", "\n", "\r\n", "\n\n", "\t\x0b", "\n \n"]
    texts = [
        "".join(
            rng.choice(["a", "a", "#😀"]) + rng.choice(separators)
            for _ in range(k % 70)
        )
        for k in range(400)
    ]
    rows = [
        *enumerate([*texts, "w " * 100_000, "\n".join(map(str, range(50_000)))]),
        *EDGE_CASE_ROWS,
    ]
    assert Counter(
        values(compute_quality_metrics(make_corpus(spark, rows)), *BASE_COLUMNS)
    ) == Counter(reference_quality_metrics(*row) for row in rows)


def test_merged_sketch_quantiles_are_within_error_bound(spark):
    numbers = np.append(np.random.default_rng(1).lognormal(0, 2, 5000), np.zeros(500))
    df = create_local_df(
        spark, [(k % 7, float(x)) for k, x in enumerate(numbers)], "batch int, x double"
    )
    merged_sketch = sketches.merge(
        sketches.build_quantile_sketch(df, ["batch"], "x"), []
    )
    assert values(merged_sketch) == values(sketches.build_quantile_sketch(df, [], "x"))
    quantiles = {"low": 0.05, "q1": 0.25, "median": 0.5, "high": 0.99}
    exact = np.quantile(numbers, list(quantiles.values()), method="inverted_cdf")
    assert list(
        sketches.estimate_quantiles(merged_sketch, [], quantiles).first()
    ) == pytest.approx([len(numbers), *exact], rel=0.0101)


def test_thresholds_adapt_to_language_and_source(spark):
    def make_symbol_heavy_text(seed: int) -> str:
        return prose(seed).replace(" ", "* ")

    rows = [(k, prose(k), "en", "news") for k in range(400)]
    rows += [(k, make_symbol_heavy_text(k), "en", "code") for k in range(400, 440)]
    rows += [(k, make_symbol_heavy_text(k), "xx", f"tiny{k}") for k in range(440, 480)]
    test_groups = [
        ("en", "news"),
        ("en", "code"),
        ("en", "rare"),
        ("xx", None),
        (None, None),
    ]
    rows += [
        (1000 + k, make_symbol_heavy_text(0), *group)
        for k, group in enumerate(test_groups)
    ]
    rejected_df = assess_quality(make_corpus(spark, rows)).filter("NOT kept")
    assert values(rejected_df, "doc_id", "failed_rules") == [
        (1000, ["symbols"]),
        (1002, ["symbols"]),
        (1004, ["symbols"]),
    ]


def test_edge_case_rows_are_filtered_independently(odd_docs, no_docs):
    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert as_tuples(filtered_df) == sorted(
        (row for row in EDGE_CASE_ROWS if not reference_quality_metrics(*row)[-1]),
        key=repr,
    )
    assert drop_low_quality(no_docs).collect() == []
    assert values(assess_quality(odd_docs.filter("doc_id IN (1, 2)")), "kept") == [
        False,
        False,
    ]


def test_quality_filter_agrees_with_labels_on_realistic_corpus(
    spark, data_dir, documents
):
    quality_df = quality_verdicts(spark, data_dir)
    assert values(quality_df, *BASE_COLUMNS) == sorted(
        reference_quality_metrics(*row) for row in documents
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()
    labelled_df = quality_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
