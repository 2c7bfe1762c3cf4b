"""Tests for secret scanning. All credentials here are synthetic and grant no access."""

import base64
import builtins
import hashlib
import os
import re
import string
from collections import Counter
from random import Random

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit

from homelake.llm.queries import read_documents, secret_spans
from homelake.llm.secret_scan import find_secrets, label_samples, train_randomness_model
from homelake.operators.frames import create_local_df
from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def spans_by_hand(text: str | None) -> tuple:
    spans = [
        (kind, *match.span(), match[group])
        for kind, regex, group, min_length in SECRET_RULES
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return train_randomness_model(
        label_samples(read_documents(spark, data_dir), max_docs=300)
    )


def compute_detection_rate(spark, model, tokens) -> float:
    spans = values(
        find_secrets(
            make_corpus(spark, [(1, f"é😀 {token} x") for token in tokens]), model, []
        ),
        "spans",
    )
    assert all(
        (span.start, span.end) == (3, 3 + len(span.secret))
        for doc_spans in spans
        for span in doc_spans
    )
    return sum(map(len, spans)) / len(tokens)


def test_pattern_spans_match_brute_force(spark, model):
    rng = Random(4)
    fragments = [
        "Token",
        "api_KEY",
        "secret",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
    ]
    fragments += ["AKIA", "ABCDEF", "0a1b" * 4, "abc"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1500)]
    texts += ["token=secret = longvalue123", f"é token={'ab' * 16} " * 20_000]
    results = find_secrets(make_corpus(spark, list(enumerate(texts))), model).collect()
    pattern_spans = {
        row.doc_id: tuple(tuple(span) for span in row.spans if span.kind != "random")
        for row in results
    }
    assert pattern_spans == dict(enumerate(map(spans_by_hand, texts)))
    assert (
        len(Counter(span[0] for spans in pattern_spans.values() for span in spans)) == 3
    )


def test_detects_unseen_keys_and_ignores_real_identifiers(spark, model):
    rng = Random(6)
    keys = [base64.urlsafe_b64encode(rng.randbytes(24)).decode() for _ in range(200)]
    keys += [
        "".join(rng.choices(string.ascii_letters + string.digits, k=20))
        for _ in range(200)
    ]
    keys += [rng.randbytes(14).hex() for _ in range(200)]
    names = [
        name
        for namespace in (F, DataFrame, pd.DataFrame, pd.errors, os, builtins)
        for name in dir(namespace)
    ]
    names += [
        "/usr/local/share/applications",
        "4000123412341234",
        "2021-06-30_backup_of_sales",
    ]
    assert compute_detection_rate(spark, model, keys) > 0.97
    assert (
        compute_detection_rate(
            spark, model, [name for name in names if len(name) >= 16]
        )
        < 0.05
    )


def test_multi_megabyte_token_is_scored_as_one_span(spark, model):
    assert (
        compute_detection_rate(
            spark, model, [base64.b64encode(Random(8).randbytes(3_000_000)).decode()]
        )
        == 1
    )


def test_likelihood_ratio_matches_markov_chain_probabilities(spark):
    samples = [("ab", True)] * 3 + [
        ("aa", False),
        (None, True),
        ("", False),
        ("b", None),
    ]
    model = train_randomness_model(
        create_local_df(spark, samples, "token string, is_random boolean"), back_off=0
    )
    ratio = spark.range(1).select(exp(model.log_likelihood_ratio(lit("ab")))).first()[0]
    assert ratio == pytest.approx((3.5 / 37) ** 2 / (1.5 / 35 * 0.5 / 35), rel=1e-3)


def test_finds_no_secrets_in_edge_case_rows(odd_docs, no_docs):
    for training_docs in (odd_docs, no_docs):
        model = train_randomness_model(label_samples(training_docs))
        assert values(find_secrets(odd_docs, model), "spans") == [[]] * len(
            EDGE_CASE_ROWS
        )
    assert find_secrets(no_docs, model).collect() == []


def test_query_hashes_pattern_spans_and_ignores_prose(spark, data_dir, documents):
    results_by_id = {row.doc_id: row for row in secret_spans(spark, data_dir).collect()}
    assert len(results_by_id) == len(documents)
    for doc in documents:
        row, spans = results_by_id[doc.doc_id], spans_by_hand(doc.text)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end, _ in spans]
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(span[0] == kind for span in spans) for kind, *_ in SECRET_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == formatted_spans
        )
        assert formatted_spans or not row.spans
