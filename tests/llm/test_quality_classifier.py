import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df, collect_sorted
from tests.llm import brute_force
from tests.llm.samples import documents, make_edge_case_documents, make_text
from vacancyflow.llm.network import Network, fit_temperature
from vacancyflow.llm.quality_classifier import (
    DIMENSIONS,
    HASH_BUCKETS,
    QualityClassifier,
    compute_pooled_features,
    build_word_vectors,
)
from vacancyflow.llm.words import Words

LABELS_SCHEMA = "doc_id long, quality int"


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = Network.fit(points[:2000], labels[:2000])
    assert (
        np.mean((network.probabilities(points[2000:]) >= 0.5) == labels[2000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.07)


def test_word_vectors_are_independent_of_partitioning(spark):
    docs = documents(spark, make_edge_case_documents())
    assert np.array_equal(
        build_word_vectors(docs.coalesce(1)), build_word_vectors(docs.repartition(3))
    )


def test_word_vectors_and_mean_pooling_match_reference(spark):
    def hash_to_bucket(word: str) -> int:
        data = np.frombuffer(word.encode(), np.uint8)
        return (
            int(Words.of(data, np.array([0, len(data)])).hashes()[0][0]) % HASH_BUCKETS
        )

    texts = [make_text(1, 40), make_text(1, 20), "one", None, "again again\tand\nagain"]
    vectors = build_word_vectors(documents(spark, enumerate(texts)))
    buckets_per_text = [
        list(map(hash_to_bucket, brute_force.split_words(text))) for text in texts
    ]
    contexts = np.zeros((HASH_BUCKETS, DIMENSIONS))
    for left, right in (
        pair
        for buckets in buckets_per_text
        for pair in brute_force.sliding_windows(buckets, 2)
    ):
        contexts[left] += vectors[right, DIMENSIONS:]
        contexts[right] += vectors[left, DIMENSIONS:]
    norms = np.linalg.norm(contexts, axis=1, keepdims=True)
    assert np.allclose(vectors[:, :DIMENSIONS] * norms, contexts, atol=1e-5)
    means = [
        vectors[buckets].sum(axis=0) / max(len(buckets), 1)
        for buckets in buckets_per_text
    ]
    assert np.allclose(
        compute_pooled_features(pa.array(texts), vectors)[:, : 2 * DIMENSIONS],
        means,
        atol=1e-6,
    )


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    def make_low_quality_text(n):
        return (
            make_text(n, 150).replace(" ", " | ")
            if n % 8
            else " ".join(f"{word} " * 5 for word in make_text(n, 30).split())
        )

    texts = {
        n: make_text(n, 150) if n % 4 else make_low_quality_text(n)
        for n in range(100, 500)
    }
    docs = documents(spark, [*texts.items(), *make_edge_case_documents()])
    train_labels = [(n, int(n % 4 > 0)) for n in range(100, 400)]
    labels_df = make_df(
        spark,
        [*train_labels, *train_labels[:9], (None, 1), (2, None), (4, 7), (9999, 1)],
        LABELS_SCHEMA,
    )
    scored = (
        QualityClassifier.fit(docs, labels_df, training_rows=250).score(docs).collect()
    )
    assert len(scored) == docs.count() and all(
        0 <= row.score <= 1 and row.id == "kept" for row in scored
    )
    scores = {row.doc_id: row.score for row in scored}
    assert all((scores[n] >= 0.5) == (n % 4 > 0) for n in range(400, 500))
    assert scores[1] == scores[2] == scores[3]


def test_scores_fall_back_to_prior_when_a_class_is_missing(spark):
    docs = documents(spark, [(1, "a"), (2, None)])
    single_class_model = QualityClassifier.fit(
        docs, make_df(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert (
        collect_sorted(single_class_model.score(docs), "score")
        == [(pytest.approx(2 / 3),)] * 2
    )
    untrained_model = QualityClassifier.fit(
        documents(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_sorted(untrained_model.score(docs), "score") == [(0.5,)] * 2
    assert untrained_model.score(documents(spark, [])).isEmpty()
