"""Positive-unlabelled learning. The insults are made up for the tests."""

import shutil
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from homelake.llm.queries import toxicity_scores
from homelake.llm.toxicity import (
    TrainingConfig,
    risk_gradient,
    score_documents,
    train_classifier,
)
from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, prose

TOXIC_WORDS = ["blorf", "snargle", "wugface", "zibbit"]


def text(doc_id: int) -> str:
    toxic_suffix = (
        f" {TOXIC_WORDS[doc_id % 4]} {TOXIC_WORDS[doc_id // 20 % 4]}"
        if doc_id % 5 == 0
        else ""
    )
    return prose(doc_id, 60) + toxic_suffix


def compute_accuracy(spark, model) -> float:
    scores = dict(
        score_documents(
            make_corpus(spark, [(k, text(k)) for k in range(5000, 5500)]), model
        ).collect()
    )
    return np.mean(
        [(score >= 0.7) == (doc_id % 5 == 0) for doc_id, score in scores.items()]
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a classifier on a corpus that is 20% toxic, with a third of the toxic documents labelled.

    Both the positive and unlabelled sets exceed their sample limits.
    """
    docs = make_corpus(spark, [(doc_id, text(doc_id)) for doc_id in range(3000)])
    return train_classifier(
        docs,
        docs.where("doc_id % 15 = 0"),
        0.2,
        TrainingConfig(max_positives=150, max_unlabelled=2000),
    )


def test_risk_gradient_matches_finite_differences_for_both_signs_of_clean_risk():
    is_positive, prior = np.arange(8) < 3, 0.4

    def compute_risk_terms(margins):
        clean_loss = 1 / (1 + np.exp(-margins))
        toxic_risk = prior * (1 - clean_loss[is_positive]).mean()
        return np.array(
            [
                toxic_risk,
                clean_loss[~is_positive].mean()
                - prior * clean_loss[is_positive].mean(),
            ]
        )

    for margins, signs in (
        (np.linspace(-1, 1, 8), [1, 1]),
        (np.where(is_positive, 4.0, -3.0), [0, -1]),
    ):
        assert np.sign(compute_risk_terms(margins)[1]) == signs[1]
        expected = [
            (compute_risk_terms(margins + step) - compute_risk_terms(margins - step))
            @ signs
            / 2e-6
            for step in np.eye(8) * 1e-6
        ]
        assert risk_gradient(
            margins, is_positive, ~is_positive, prior
        ) == pytest.approx(expected, abs=1e-6)


def test_classifies_unseen_documents_without_negative_labels(spark, model):
    assert compute_accuracy(spark, model) > 0.98


@pytest.mark.parametrize("is_toxic", [False, True])
def test_training_is_robust_to_many_duplicates(spark, is_toxic):
    duplicates_df = spark.range(-3000, 0).select(
        "id", lit(prose(1, 3000) + " blorf" * 60 * is_toxic)
    )
    docs = (
        make_corpus(spark, [(doc_id, text(doc_id)) for doc_id in range(3000)])
        .select("doc_id", "text")
        .union(duplicates_df)
    )
    positives_df = docs.where(
        f"doc_id % 15 = 0 AND doc_id >= 0 OR doc_id % 3 = 0 AND doc_id < 0 AND {is_toxic}"
    )
    assert (
        compute_accuracy(
            spark, train_classifier(docs, positives_df, 0.6 if is_toxic else 0.1)
        )
        > 0.98
    )


def test_detects_toxicity_at_end_of_long_document(spark, model):
    rows = [(1, prose(1, 20_000)), (2, prose(1, 20_000) + " blorf, Zibbit!" * 50)]
    (_, clean_score), (_, toxic_score) = values(
        score_documents(make_corpus(spark, rows), model)
    )
    assert clean_score < 0.7 < toxic_score


def test_training_and_scoring_handle_edge_case_rows(odd_docs, model):
    for classifier in (
        model,
        train_classifier(
            odd_docs, odd_docs.where("doc_id IN (1, 6, 8) OR doc_id IS NULL"), 0.3
        ),
    ):
        scored = score_documents(odd_docs, classifier).collect()
        assert sorted((row.doc_id for row in scored), key=repr) == sorted(
            (row[0] for row in EDGE_CASE_ROWS), key=repr
        )
        assert all(0 <= row.score <= 1 for row in scored)
        assert dict(scored)[1] == dict(scored)[2] == min(row.score for row in scored)


def test_scores_default_to_prior_without_positive_examples(odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        classifier = train_classifier(docs, no_docs, 0.25)
        assert values(score_documents(odd_docs, classifier), "score") == pytest.approx(
            [0.25] * len(EDGE_CASE_ROWS)
        )
    assert score_documents(no_docs, classifier).collect() == []


def test_held_out_documents_are_scored_accurately_without_label_leakage(
    spark, data_dir, tmp_path
):
    dataset_dir = Path(data_dir).with_name("sf0.1")
    labels = pd.read_parquet(dataset_dir / "labels.parquet")
    scored = (
        toxicity_scores(spark, str(dataset_dir))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored.doc_id
    ]
    test_set = scored[scored.held_out].merge(labels)
    assert (
        test_set.predicted[test_set.toxic == 1].mean() > 0.9
        and test_set.predicted[test_set.toxic == 0].mean() < 0.01
    )

    shutil.copy(dataset_dir / "documents.parquet", tmp_path)
    flipped_labels = labels.toxic.where(
        ~labels.doc_id.isin(test_set.doc_id), 1 - labels.toxic
    )
    labels.assign(toxic=flipped_labels).to_parquet(tmp_path / "labels.parquet")
    assert scored.equals(
        toxicity_scores(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
