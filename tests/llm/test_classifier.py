"""Test log-count ratios against direct counts, the solver against a known optimum, and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from rxbeat.llm import classifier
from rxbeat.llm.classifier import (
    TrainingConfig,
    fit_hinge,
    extract_features,
    compute_log_count_ratios,
    train_classifier,
    with_score,
)
from rxbeat.llm.corpus import read_table
from rxbeat.llm.queries import quality_scores
from tests.compare import collect_by_key
from tests.factory import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_corpus,
    documents,
    write_tables,
)

TEXT_GENERATOR = TextGenerator(5)
LABELS = {doc_id: int(doc_id % 4 > 0) for doc_id in range(240)}
TEXTS = [
    TEXT_GENERATOR.prose(1 + doc_id % 30) if label else TEXT_GENERATOR.junk()
    for doc_id, label in LABELS.items()
]


def create_labels_df(spark, labels):
    return create_df(spark, {"doc_id": "bigint", "label": "int"}, list(labels))


def test_log_count_ratios_use_smoothed_document_frequencies_per_class(at_scale):
    counts = np.zeros((2, classifier.NUM_FEATURES))
    for text, label in zip(TEXTS, LABELS.values(), strict=True):
        counts[label, extract_features(pa.array([text]))[1]] += 1
    is_frequent = counts.sum(axis=0) >= 3
    negative, positive = counts[:, is_frequent] + 1
    ratios = compute_log_count_ratios(
        create_corpus(at_scale, TEXTS).join(
            create_labels_df(at_scale, LABELS.items()), "doc_id"
        ),
        TrainingConfig(),
    )
    assert ratios[is_frequent] == pytest.approx(
        np.log(positive / positive.sum() * negative.sum() / negative), abs=1e-5
    )
    assert not ratios[~is_frequent].any()


def test_features_are_deduplicated_per_document_and_never_span_documents():
    row_indices, features = extract_features(pa.array(["a b a b a", None, "b"]))
    assert np.bincount(
        row_indices[features < classifier.NUM_WORD_FEATURES]
    ).tolist() == [4, 0, 1]


@pytest.mark.parametrize(("cost", "weight"), [(10, 2), (0.5, 0.5)])
def test_coordinate_descent_converges_to_soft_margin_optimum(cost, weight):
    vectors = [(np.array([7]), np.array([value])) for value in (0.5, 4, -0.5, -4)]
    weights, bias = fit_hinge(
        vectors,
        np.array([1, 1, -1, -1]),
        TrainingConfig(cost=cost, epochs=500, tolerance=1e-9),
    )
    assert (weights[7], bias) == pytest.approx((weight, 0), abs=1e-6)


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path_factory):
    def compute_scores(labels):
        folder = write_tables(
            tmp_path_factory.mktemp("labelled"),
            documents([*TEXTS, *EDGE_CASE_TEXTS]),
            labels,
        )
        return collect_by_key(
            quality_scores(spark, folder), "doc_id", "held_out", "score", "predicted"
        )

    results = compute_scores(LABELS)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in results.values()
    )
    held_out_ids = [doc_id for doc_id in LABELS if results[doc_id][0]]
    assert len(held_out_ids) > 30
    assert [results[doc_id][2] for doc_id in held_out_ids] == [
        LABELS[doc_id] for doc_id in held_out_ids
    ]
    assert (
        compute_scores(LABELS | {doc_id: 1 - LABELS[doc_id] for doc_id in held_out_ids})
        == results
    )


def test_held_out_accuracy_on_sample_data(spark, sample):
    scored_df = (
        quality_scores(spark, sample)
        .join(read_table(spark, sample, "labels"), "doc_id")
        .filter("held_out")
    )
    assert scored_df.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.97


def test_training_sample_respects_row_and_entry_limits(spark, monkeypatch):
    fit_inputs = []
    monkeypatch.setattr(
        classifier,
        "fit_hinge",
        lambda *args: fit_inputs.append(args[0]) or fit_hinge(*args),
    )
    for config in (TrainingConfig(sample_rows=20), TrainingConfig(sample_entries=3000)):
        train_classifier(
            create_corpus(spark, TEXTS), create_labels_df(spark, LABELS.items()), config
        )
    assert len(fit_inputs[0]) == 20
    assert 2000 < sum(len(features) for features, _ in fit_inputs[1]) <= 3000


@pytest.mark.parametrize(
    ("labels", "side"),
    [([(None, 1), (0, None), (1, 7), (999, 0)], 0), ([(1, 1), (1, 1)], 1)],
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, side):
    docs = create_corpus(spark, TEXTS[:4] + EDGE_CASE_TEXTS)
    scored_df = with_score(
        docs, train_classifier(docs, create_labels_df(spark, labels))
    )
    assert {np.sign(row.score - 0.5) for row in scored_df.collect()} == {side}


def test_training_sample_is_sorted_without_copying_features():
    chunks = [
        pa.table({"doc_id": [n], "label": [n % 2], "features": [[n, n + 1]]})
        for n in (2, 1)
    ]
    labels, features = classifier._collect_sorted_examples(
        pa.concat_tables(chunks), ["doc_id"]
    )
    assert (labels.tolist(), [doc_features.tolist() for doc_features in features]) == (
        [1, 0],
        [[1, 2], [2, 3]],
    )
    assert np.shares_memory(
        features[0], chunks[1]["features"].chunk(0).values.to_numpy()
    )
