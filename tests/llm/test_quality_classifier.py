"""Test the quality classifier's gradients, full-text coverage and held-out predictions."""

import numpy as np
import pytest

from stayscout.llm import byte_network
from stayscout.llm.byte_network import CHUNK_BYTES, FILTER_BYTES, Network
from stayscout.llm.quality_classifier import score_quality, train_classifier
from stayscout.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_checked_results,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_spam(seed: int, n_words: int) -> str:
    """Generate synthetic spam text."""
    text = generate_text(seed, n_words)
    return text.upper() if seed % 2 else text.replace(" ", "$$$ ")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(6)
    network = Network(
        *(rng.normal(0, 0.2, w.shape) for w in byte_network.init_network(rng))
    )
    texts = [rng.bytes(400), rng.bytes(400)]
    labels = np.array([0.0, 1.0])

    def compute_loss(layer: int, step: np.ndarray) -> float:
        perturbed = Network(
            *network[:layer], network[layer] + step, *network[layer + 1 :]
        )
        return -np.log(
            np.abs(1 - labels - [perturbed.probability(text) for text in texts])
        ).mean()

    chunks = np.stack([byte_network.split_into_chunks(text) for text in texts])
    for layer, gradient in enumerate(
        byte_network.compute_gradients(network, chunks, labels)
    ):
        step = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (
            compute_loss(layer, step) - compute_loss(layer, -step)
        ) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


@pytest.mark.parametrize(
    "size", [5, CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 1000, 5001]
)
def test_every_filter_window_is_contained_in_a_chunk(size):
    def get_windows(values: list[int]) -> set[tuple]:
        return set(
            zip(*(values[offset:] for offset in range(FILTER_BYTES)), strict=False)
        )

    text = np.random.default_rng(size).bytes(size)
    chunks = byte_network.split_into_chunks(text).tolist()
    assert get_windows(list(text)) <= set().union(*map(get_windows, chunks))


def test_classifies_unlabeled_documents_using_full_text(spark):
    rows = [
        (n, generate_text(n, 80) if n % 3 else generate_spam(n, 80)) for n in range(300)
    ]
    rows += [
        (300, f"{generate_text(1, 500)} {generate_spam(2, 9000)}"),
        (301, f"{generate_spam(2, 500)} {generate_text(1, 9000)}"),
    ]
    label_rows = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (None, 0),
        (9000, None),
        (1, 1),
    ]
    documents_df = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    network = train_classifier(
        documents_df, create_small_df(spark, label_rows, LABELS_SCHEMA), steps=120
    )
    results = collect_checked_results(
        score_quality(documents_df, network), rows + EDGE_CASE_ROWS
    )
    scores = {row["doc_id"]: row["quality_score"] for row in results}
    assert [scores[n] >= 0.5 for n in range(150, 302)] == [
        n % 3 > 0 for n in range(150, 302)
    ]
    assert (
        all(0 <= row["quality_score"] <= 1 for row in results)
        and scores[9000] == scores[9001]
    )


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(byte_network, "train", lambda texts, *_: texts)
    documents_df = create_documents_df(spark, [(n, f"{n:010d}") for n in range(50)] * 2)
    labels_df = create_small_df(spark, [(n, 1) for n in range(50)], LABELS_SCHEMA)
    assert len(set(train_classifier(documents_df, labels_df, sample_documents=7))) == 7
    assert len(train_classifier(documents_df, labels_df, sample_bytes=45)) == 4


def test_scores_default_to_one_half_without_labels(spark):
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS)
    network = train_classifier(documents_df, create_small_df(spark, [], LABELS_SCHEMA))
    results = collect_checked_results(
        score_quality(documents_df, network), EDGE_CASE_ROWS
    )
    assert {row["quality_score"] for row in results} == {0.5}
