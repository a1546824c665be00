"""Tests for the quality classifier: gradients, full-text coverage and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import documents, random_text, table
from wattledger.llm import bytenet, queries
from wattledger.llm.quality import (
    drop_low_quality,
    fit_quality_classifier,
    score_quality,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})


def example(seed: int) -> str:
    """Return clean text for an odd seed and deliberately garbled text for an even seed."""
    text = random_text(10 + seed % 90, seed)
    return text if seed % 2 else text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def network(spark) -> bytenet.Network:
    docs = documents(
        spark,
        [(doc_id, example(doc_id)) for doc_id in range(60)] + [(None, "a"), (60, None)],
    )
    labels = table(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(62)] + [(None, 1), (3, None), (5, 7)],
        LABEL_SCHEMA,
    )
    return fit_quality_classifier(docs, labels, steps=60)


def test_forward_pass_matches_reference():
    rng = np.random.default_rng(1)
    network = bytenet.Network(
        *[param + rng.normal(0, 0.3, param.shape) for param in bytenet.init_network()]
    )
    chunk_size = bytenet.CHUNK_BYTES
    filter_width = bytenet.FILTER_WIDTH

    def reference_hidden(chunk: bytes) -> np.ndarray:
        symbols = [*chunk, *[256] * (chunk_size - len(chunk))]
        windows = [
            symbols[i : i + filter_width] for i in range(chunk_size - filter_width + 1)
        ]
        activations = [
            sum(network.filters[offset, symbol] for offset, symbol in enumerate(window))
            for window in windows
        ]
        features = [
            *(np.max(activations, axis=0) - 1),
            np.log((1 + len(chunk)) / (1 + chunk_size)),
        ]
        return np.maximum(features @ network.hidden + network.hidden_bias, 0)

    def reference_probability(data: bytes) -> float:
        last_start = max(len(data) - chunk_size, 0)
        chunks = [
            data[start : start + chunk_size]
            for start in [*range(0, last_start, bytenet.CHUNK_STRIDE), last_start]
        ]
        logit = (
            np.mean([reference_hidden(chunk) for chunk in chunks], axis=0)
            @ network.output
            + network.output_bias[0]
        )
        return 1 / (1 + np.exp(-logit))

    texts = [
        "",
        "é",
        "x" * chunk_size,
        "y" * (chunk_size + 1),
        example(88),
        random_text(400, "long"),
    ]
    expected = [reference_probability(text.encode()) for text in texts]
    assert bytenet.predict_proba(network, pa.array(texts)) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = bytenet.Network(
        *[param + rng.normal(0, 0.1, param.shape) for param in bytenet.init_network()]
    )
    texts = pa.array([example(1), example(88), ""])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = bytenet.predict_proba(
            network._replace(**{name: getattr(network, name) + delta}), texts
        )
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for name, grad in (
        bytenet.compute_gradient(network, texts, labels)._asdict().items()
    ):
        step = rng.normal(0, 1e-7, grad.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((grad * step).sum(), rel=1e-3), name


def test_detects_byte_ngrams_across_chunk_boundaries():
    detector = bytenet.Network(
        *[np.zeros_like(param) for param in bytenet.init_network()]
    )
    detector.filters[range(4), list(b"wxyz"), 0] = 1
    detector.hidden[0, 0], detector.hidden_bias[0], detector.output[0] = 1, -2, 10
    texts = ["." * offset + "wxyz" + "." * (900 - offset) for offset in range(901)]
    scores = bytenet.predict_proba(detector, pa.array([*texts, "..wx", "yz.."]))
    assert (scores[:-2] > 0.9).all() and (scores[-2:] == 0.5).all()


def test_drops_unseen_low_quality_documents(spark, network):
    docs = documents(spark, [(doc_id, example(doc_id)) for doc_id in range(100, 200)])
    filtered_rows = drop_low_quality(
        docs.withColumn("score", lit("kept")), network
    ).collect()
    assert sorted((row.doc_id, row.score) for row in filtered_rows) == [
        (doc_id, "kept") for doc_id in range(101, 200, 2)
    ]


def test_scores_edge_case_rows(spark, network):
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(200_000, 1)),
        (4, f"{random_text(100, 2)} {example(88) * 100}"),
        *[(None, "a")] * 2,
    ]
    scored = score_quality(documents(spark, rows), network).collect()
    by_id = {row.doc_id: row for row in scored}
    assert len(scored) == 6 and all(0 <= row.score <= 1 for row in scored)
    assert by_id[1].score == pytest.approx(by_id[2].score)
    assert (by_id[3].predicted, by_id[4].predicted) == (1, 0)
    assert score_quality(documents(spark, []), network).collect() == []


def test_conflicting_labels_give_neutral_score(spark):
    docs = documents(spark, [(1, "a")])
    network = fit_quality_classifier(docs, table(spark, [(1, 0), (1, 1)], LABEL_SCHEMA))
    assert score_quality(docs, network).select("score", "predicted").first() == (0.5, 1)


def test_capped_training_sample_is_independent_of_row_order(spark):
    rows = [(doc_id, example(doc_id)) for doc_id in range(40)]
    labels = table(spark, [(doc_id, doc_id % 2) for doc_id in range(40)], LABEL_SCHEMA)
    model_a, model_b = (
        fit_quality_classifier(documents(spark, order), labels, max_examples=9, steps=5)
        for order in (rows, rows[::-1])
    )
    assert all(np.array_equal(*pair) for pair in zip(model_a, model_b, strict=True))


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    scores_df = queries.quality_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = scores_df.filter("quality IS NOT NULL").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label, min_recall in ((1, 0.98), (0, 0.8)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= min_recall
        )
