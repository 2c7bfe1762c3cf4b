"""Train a toxicity classifier from confirmed toxic and unlabelled documents, with no labelled negatives.

Uses non-negative positive-unlabelled (nnPU) learning (Kiryo, Niu, du Plessis and Sugiyama, 2017). The loss on clean
text is estimated as the loss on unlabelled text minus the toxic contribution, weighted by the class prior. A negative
estimate indicates overfitting and is corrected with a gradient ascent step.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    lit,
    log,
    when,
    xxhash64,
)

from homelake.llm.corpus import sample_condition
from homelake.llm.expressions import sampling_hash, text_or_empty
from homelake.session import materialize_summary, materialize

_FEATURE_BITS = 20
N_FEATURES = 2**_FEATURE_BITS

# Minimum number of folds, so each model holds out at most a quarter of the unlabelled documents.
_MIN_PARTS = 4
_STEM_BYTES = (4, 5, 6)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# 2 ** 64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for ``train_classifier``.

    The training sample contains the full text of at most ``max_positives`` confirmed and ``max_unlabelled`` unlabelled
    documents. ``n_models`` classifiers are trained in parallel, each holding out a different fold of the unlabelled
    documents, and then averaged. At most ``max_features`` features are selected: those significantly more frequent in
    distinct positive texts than overall, with a G statistic of at least ``min_evidence``.
    """

    max_positives: int = 10_000
    max_unlabelled: int = 40_000
    n_models: int = 4
    max_features: int = 5_000
    min_evidence: float = 6.0
    l1: float = 0.01
    l2: float = 0.005
    n_steps: int = 200
    step_size: float = 0.2


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A logistic model with ``weights`` for the hashed ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed feature indices and values for the words and word prefixes in a text.

    Each value is roughly the square root of the count per 100 words, so incidental words do not add up in long texts.
    """
    words = text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()
    prefixes = np.array(words, "S8").view("<u8")
    word_hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) | 2**63
    stems = [prefixes[prefixes >> 8 * (n - 1) > 0] & 256**n - 1 for n in _STEM_BYTES]
    hashes = (
        np.concatenate([word_hashes, *stems]) * _HASH_MULTIPLIER >> 64 - _FEATURE_BITS
    )
    features, counts = np.unique(hashes.astype(np.int32), return_counts=True)
    return features, np.sqrt(counts / (1 + len(words) / 100))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def risk_gradient(
    margins: np.ndarray, n_positive: np.ndarray, n_unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the sigmoid-loss nnPU risk with respect to each margin, weighted by occurrence counts."""
    positive_weights = prior * n_positive / n_positive.sum()
    negative_weights = n_unlabelled / n_unlabelled.sum() - positive_weights
    scores = _sigmoid(margins)
    weights = (
        -negative_weights
        if (negative_weights * scores).sum() < 0
        else negative_weights - positive_weights
    )
    return weights * scores * (1 - scores)


def _fit(
    examples: pa.Table, n_features: int, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Fit with full-batch Adam and return the weights followed by the bias. Weights are clipped to be non-negative."""
    n_positive = examples["n_positive"].to_numpy()
    n_unlabelled = examples["n_unlabelled"].to_numpy()
    column_lists = examples["columns"].combine_chunks()
    rows = column_lists.value_parent_indices().to_numpy()
    columns = column_lists.flatten().to_numpy()
    values = examples["values"].combine_chunks().flatten().to_numpy()
    parameters = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    mean, mean_square = np.zeros((2, n_features + 1))
    for step in range(1, config.n_steps + 1):
        margins = (
            np.bincount(rows, values * parameters[columns], len(examples))
            + parameters[-1]
        )
        margin_grads = risk_gradient(margins, n_positive, n_unlabelled, prior)
        penalty = (config.l1 + config.l2 * parameters[:-1]) * prior / n_positive.sum()
        gradient = np.append(
            np.bincount(columns, values * margin_grads[rows], n_features) + penalty,
            margin_grads.sum(),
        )
        mean = 0.9 * mean + 0.1 * gradient
        mean_square = 0.999 * mean_square + 0.001 * gradient**2
        direction = (
            mean / (1 - 0.9**step) / (np.sqrt(mean_square / (1 - 0.999**step)) + 1e-8)
        )
        parameters -= config.step_size * (1 - step / (config.n_steps + 1)) * direction
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters


def _sample_training_data(
    docs: DataFrame, confirmed: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return each distinct sampled ``text`` with its positive count and per-model unlabelled counts.

    Unlabelled documents are sampled from the whole corpus, including toxic documents.
    """
    confirmed_ids = confirmed.select("doc_id").dropna()
    positives = confirmed_ids.filter(
        sample_condition(confirmed_ids, sampling_hash("doc_id"), config.max_positives)
    ).distinct()
    is_unlabelled = sample_condition(
        docs, sampling_hash("doc_id", lit("unlabelled")), config.max_unlabelled
    )
    # The broadcast size is bounded by max_positives.
    flagged_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(positives.withColumn("confirmed", lit(True))), "doc_id", "left"
    )
    holdout_fold = when(
        is_unlabelled, sampling_hash("doc_id") % max(config.n_models, _MIN_PARTS)
    )
    n_unlabelled = array(
        *(
            count_if(holdout_fold != model_index)
            for model_index in range(config.n_models)
        )
    )
    grouped_by_text = flagged_docs.filter(col("confirmed") | is_unlabelled).groupBy(
        "text"
    )
    return materialize(
        grouped_by_text.agg(
            count("confirmed").alias("n_positive"), n_unlabelled.alias("n_unlabelled")
        )
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, N_FEATURES), np.int32)
    for batch in batches:
        for text, n_positive, n_unlabelled in zip(*batch.columns):
            counts[:, text_features(text.as_py())[0]] += [
                [any(n_unlabelled.as_py())],
                [n_positive.as_py() > 0],
            ]
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [seen, counts[0, seen], counts[1, seen]], ["feature", "unlabelled", "positive"]
    )


def _select_features(
    sample: DataFrame, prior: float, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that are overrepresented in positive texts, along with their log lift."""
    partial_counts = sample.mapInArrow(
        _count_features, "feature bigint, unlabelled int, positive int"
    )
    sums = [F.sum(name).alias(name) for name in ("unlabelled", "positive")]
    counts = materialize_summary(partial_counts.groupBy("feature").agg(*sums))
    totals = counts.agg(*sums).first()
    expected = (
        (col("unlabelled") + 0.5) * (totals.positive or 1) / (totals.unlabelled or 1)
    )
    log_lift = log(col("positive") / expected)
    g_statistic = 2 * (col("positive") * (log_lift - 1) + expected)
    significant_features = counts.filter(
        (col("positive") >= min(2, prior**-0.5) * expected)
        & (g_statistic >= config.min_evidence)
    )
    top_features = (
        significant_features.orderBy(g_statistic.desc(), "feature")
        .limit(config.max_features)
        .select("feature", log_lift)
        .collect()
    )
    return np.array([row[0] for row in top_features], np.int64), np.array(
        [row[1] for row in top_features]
    )


def train_classifier(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a classifier on ``docs``, using those whose ``doc_id`` is in ``confirmed`` as known toxic examples.

    ``prior`` is the fraction of toxic documents in ``docs``; overestimating it is safer than underestimating it.
    Duplicate texts and rows are stored once and weighted by their count. Null text is treated as empty, and a null id
    is never confirmed. If there is no usable training signal, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be between 0 and 1")
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    sample = _sample_training_data(docs, confirmed, config)
    features, log_lifts = _select_features(sample, prior, config)
    # A feature that occurs only in toxic documents has a lift of 1 / prior. Scale down features with a lower lift.
    scales = (log_lifts / -np.log(prior)).clip(max=1)

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_by_feature = np.full(N_FEATURES, -1, np.int32)
        column_by_feature[features] = np.arange(len(features))
        for batch in batches:
            columns, values = [], []
            for text in batch["text"]:
                doc_features, doc_values = text_features(text.as_py())
                is_selected = column_by_feature[doc_features] >= 0
                columns.append(column_by_feature[doc_features[is_selected]])
                values.append(doc_values[is_selected] * scales[columns[-1]])
            sparse_batch = batch.drop_columns("text").append_column(
                "columns", pa.array(columns, pa.list_(pa.int32()))
            )
            yield sparse_batch.append_column(
                "values", pa.array(values, pa.list_(pa.float64()))
            )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            sorted_examples = pa.Table.from_batches(partition_batches).sort_by(
                "text_hash"
            )
            if (
                sorted_examples["n_positive"].to_numpy().any()
                and sorted_examples["n_unlabelled"].to_numpy().any()
            ):
                yield pa.record_batch(
                    {
                        "parameters": [
                            _fit(sorted_examples, len(features), prior, config)
                        ]
                    }
                )

    counts_schema = "text_hash bigint, n_positive bigint, n_unlabelled array<bigint>"
    hashed_sample = sample.select(xxhash64("text").alias("text_hash"), "*")
    examples = hashed_sample.mapInArrow(
        vectorize_batches, f"{counts_schema}, columns array<int>, values array<double>"
    )
    per_model_examples = examples.selectExpr(
        "* EXCEPT (n_unlabelled)", "posexplode(n_unlabelled) AS (model, n_unlabelled)"
    )
    model_parameters = per_model_examples.repartitionById(
        config.n_models, "model"
    ).mapInArrow(fit_partition, "parameters array<double>")
    fitted_models = model_parameters.collect() if len(features) else []
    if not fitted_models:
        return ToxicityModel(
            features[:0], scales[:0], float(np.log(prior / (1 - prior)))
        )
    parameters = np.mean(sorted(row.parameters for row in fitted_models), axis=0)
    return ToxicityModel(features, parameters[:-1] * scales, float(parameters[-1]))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` between 0 and 1, based only on that row's full text.

    Null or empty text has no features and therefore gets the model's minimum score.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(N_FEATURES)
        weights[model.features] = model.weights
        for batch in batches:
            feature_vectors = (text_features(text.as_py()) for text in batch["text"])
            margins = np.array(
                [
                    (weights[features] * values).sum()
                    for features, values in feature_vectors
                ]
            )
            yield pa.record_batch(
                [batch["doc_id"], _sigmoid(margins + model.bias)], ["doc_id", "score"]
            )

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(score_batches, "doc_id bigint, score double")
