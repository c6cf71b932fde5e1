"""An NBSVM text classifier: a support vector machine with naive Bayes features (Wang and Manning, 2012).

Texts are represented as binary hashed n-gram features, each scaled by the log-count ratio of the two classes,
with Spark counting over all labelled documents. A linear model with hinge loss is then fitted on a bounded
sample by dual coordinate descent (Hsieh et al., 2008), and Platt scaling converts its margin to a score.

There are two feature groups, each L2-normalised: word n-grams, and n-grams of word shapes such as
``Aa.``, ``A!`` or a repeated-word marker. Shape features let the model generalise to unseen words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxbeat.llm.arrays import (
    to_list_array,
    hash_ngrams,
    hash_strings,
    run_start_mask,
    mix64,
    deduplicate_sorted,
    split_words,
)
from rxbeat.llm.blocks import Columns, with_arrow_columns
from rxbeat.llm.corpus import pack_rows, text_or_empty
from rxbeat.llm.counting import Counts, reduce_shards, build_count_runs
from rxbeat.operators.combine import broadcast_if_small
from rxbeat.operators.ranking import unpartitioned_window
from rxbeat.session import get_shuffle_partitions
from rxbeat.sources.scratch import stage

NUM_WORD_FEATURES = 2**20
NUM_SHAPE_FEATURES = 2**16
NUM_FEATURES = NUM_WORD_FEATURES + NUM_SHAPE_FEATURES
FEATURE_BITS = NUM_FEATURES.bit_length()
WORD_ORDERS = (1, 2)
SHAPE_ORDERS = (1, 2, 3, 4)
# A word shape collapses each run of lowercase letters, uppercase letters or digits to one character.
SHAPE_CLASSES = {r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{Lu}+": "A", r"\p{N}+": "0"}
REPEATED_SHAPE = np.uint64(1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a classifier.

    To bound memory use, the SVM is fitted on at most ``sample_rows`` documents and ``sample_entries`` n-grams
    in total, sampled using ``seed``. N-grams that occur in fewer than ``min_documents`` labelled documents
    are ignored to avoid overfitting to those documents.
    """

    sample_rows: int = 10_000
    sample_entries: int = 8_000_000
    min_documents: int = 3
    smoothing: float = 1.0
    cost: float = 1.0
    epochs: int = 30
    tolerance: float = 0.05
    seed: int = 0


class Classifier(NamedTuple):
    """A trained model: log-count ratios, plus the weights and bias that give the log odds of label 1."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct features of each text as (row indices, feature indices), sorted by row and feature."""
    words = split_words(texts)
    shapes = words.vocabulary
    for pattern, replacement in SHAPE_CLASSES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shape_hashes = np.where(
        run_start_mask(words.codes, words.rows),
        hash_strings(shapes)[words.codes],
        REPEATED_SHAPE,
    )
    feature_groups = (
        (words.hashes(), WORD_ORDERS, 0, NUM_WORD_FEATURES),
        (shape_hashes, SHAPE_ORDERS, NUM_WORD_FEATURES, NUM_SHAPE_FEATURES),
    )
    row_prefixes = words.rows.astype(np.uint64) << FEATURE_BITS
    packed_keys = []
    for tokens, orders, offset, num_buckets in feature_groups:
        for order in orders:
            hashes, starts = hash_ngrams(tokens, words.rows, order)
            packed_keys.append(
                row_prefixes[starts] | (mix64(hashes) & num_buckets - 1) + offset
            )
    distinct_keys = deduplicate_sorted(np.concatenate(packed_keys)).view(np.int64)
    return distinct_keys >> FEATURE_BITS, distinct_keys & 2**FEATURE_BITS - 1


def scaled(rows: np.ndarray, features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Return each feature's log-count ratio, L2-normalised per row and feature group."""
    values = ratios[features]
    vector_ids = 2 * rows + (features >= NUM_WORD_FEATURES)
    norms = np.sqrt(np.bincount(vector_ids, values * values))
    return (values / np.where(norms > 0, norms, 1)[vector_ids]).astype(np.float32)


def compute_log_count_ratios(examples: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Compute the log ratio of each feature's smoothed relative frequency in class 1 to that in class 0."""

    def extract_keys(block: pa.RecordBatch) -> np.ndarray:
        rows, features = extract_features(block["text"])
        return (block["label"].to_numpy()[rows] * NUM_FEATURES + features).astype(
            np.uint64
        )

    def to_columns(key_counts: Counts) -> Columns:
        return {"cell": key_counts[0], "documents": key_counts[1]}

    runs = build_count_runs(
        examples.select("label", "text"),
        extract_keys,
        min(get_shuffle_partitions(examples.sparkSession), 1024),
    )
    counts = np.zeros((2, NUM_FEATURES))
    for batch in (
        reduce_shards(runs, to_columns, "cell int, documents bigint")
        .toArrow()
        .to_batches()
    ):
        counts.put(batch["cell"].to_numpy(), batch["documents"].to_numpy())
    is_frequent = counts.sum(axis=0) >= config.min_documents
    smoothed = counts[:, is_frequent] + config.smoothing
    negative, positive = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(NUM_FEATURES, np.float32)
    ratios[is_frequent] = np.log(positive / negative)
    return ratios


def fit_hinge(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss.

    Vectors are sparse (feature indices, values) pairs. Each step solves the dual exactly for one example.
    """
    weights = np.zeros(NUM_FEATURES)
    bias = 0.0
    alphas = np.zeros(len(vectors))
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    permutation = np.random.default_rng(config.seed).permutation
    for _ in range(config.epochs):
        max_update = 0.0
        for row in permutation(len(vectors)):
            features, values = vectors[row]
            gradient = signs[row] * (weights[features] @ values + bias) - 1
            delta = (
                min(max(alphas[row] - gradient / hessian_diag[row], 0), config.cost)
                - alphas[row]
            )
            if delta:
                alphas[row] += delta
                weights[features] += delta * signs[row] * values
                bias += delta * signs[row]
                max_update = max(max_update, abs(delta) * hessian_diag[row])
        if max_update < config.tolerance:
            break
    return weights, bias


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_platt_scale(margins: np.ndarray, signs: np.ndarray) -> float:
    """Fit the factor (at least 1) that converts margins to log odds, using Platt's smoothed targets."""
    num_positive = np.sum(signs > 0)
    num_negative = np.sum(signs < 0)
    targets = np.where(
        signs > 0, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    low, high = 1.0, 100.0
    while high > low * 1.001:
        middle = sqrt(low * high)
        low, high = (
            (middle, high)
            if (targets - _sigmoid(middle * margins)) @ margins > 0
            else (low, middle)
        )
    return low


def _collect_sorted_examples(
    sample: pa.Table, keys: Sequence[str]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return labels and features sorted by ``keys``, without copying the features, which are most of the table."""
    order = pc.sort_indices(
        sample.select(keys), [(name, "ascending") for name in keys]
    ).to_numpy()
    features = [row_features.values.to_numpy() for row_features in sample["features"]]
    return sample["label"].to_numpy()[order], [features[row] for row in order]


def _sample_examples(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Draw a bounded sample for SVM training and return its labels and features."""
    sample_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    sort_keys = sample_hash, "doc_id", "label", "version"
    matched_labels = labels.join(texts, "doc_id", "left_semi")
    candidates_df = texts.join(
        F.broadcast(matched_labels.orderBy(*sort_keys[:3]).limit(config.sample_rows)),
        "doc_id",
    )

    def compute_features(block: pa.Array) -> Columns:
        rows, features = extract_features(block)
        return {
            "features": to_list_array(
                features.astype(np.int32), np.bincount(rows, minlength=len(block))
            )
        }

    features_df = with_arrow_columns(
        candidates_df, compute_features, "features array<int>", F.col("text")
    )
    features_df = stage(
        features_df.withColumns(
            {"version": F.xxhash64("text"), "entries": F.size("features")}
        ).drop("text")
    )
    window = unpartitioned_window().orderBy(*sort_keys)
    within_limits = (F.sum("entries").over(window) <= config.sample_entries) & (
        F.rank().over(window) <= config.sample_rows
    )
    selected_df = (
        features_df.drop("features")
        .distinct()
        .withColumn("fits", within_limits)
        .filter("fits")
    )
    sample_df = features_df.join(
        F.broadcast(selected_df), list(sort_keys[1:]), "left_semi"
    ).dropDuplicates(sort_keys[1:])
    return _collect_sorted_examples(sample_df.toArrow(), sort_keys[1:])


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train a classifier on the documents with a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Other labels, null ids and labels without a document are ignored, and null text is treated as empty.
    With no training examples, every text scores 0.5.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    labels = (
        labels.filter(F.col("label").isin(0, 1))
        .select("doc_id", F.col("label").cast("int"))
        .distinct()
    )
    ratios = compute_log_count_ratios(
        texts.join(broadcast_if_small(labels), "doc_id"), config
    )
    sample_labels, features = _sample_examples(texts, labels, config)
    vectors = [
        (indices, scaled(np.zeros_like(indices), indices, ratios))
        for indices in features
    ]
    signs = 2.0 * sample_labels - 1
    weights, bias = fit_hinge(vectors, signs, config)
    platt_scale = _fit_platt_scale(
        np.array([weights[indices] @ values + bias for indices, values in vectors]),
        signs,
    )
    return Classifier(
        ratios, (weights * platt_scale).astype(np.float32), float(bias * platt_scale)
    )


def with_score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that the full ``text`` has label 1.

    The score depends only on the text. Null or empty text is scored from the bias alone.
    """
    classifier_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(classifier))

    def compute_scores(texts: pa.Array) -> Columns:
        ratios, weights, bias = classifier_broadcast.value
        rows, features = extract_features(texts)
        log_odds = (
            np.bincount(
                rows, weights[features] * scaled(rows, features, ratios), len(texts)
            )
            + bias
        )
        return {"score": _sigmoid(log_odds)}

    return with_arrow_columns(docs, compute_scores, "score double", text_or_empty())


def filter_by_score(
    docs: DataFrame, classifier: Classifier, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return (
        with_score(pack_rows(docs), classifier)
        .filter(F.col("score") >= min_score)
        .select("row.*")
    )
