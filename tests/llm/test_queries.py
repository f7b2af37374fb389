"""Tests for the named queries on the sample tables, checked against brute-force results or held-out labels."""

import io
import os
import pickle
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.serializers import CloudPickleSerializer
from tokenizers import Tokenizer

from tests.llm import brute_force
from vacancyflow.llm import queries
from vacancyflow.llm.tokens import DEFAULT_TOKENIZER


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


class ImportCheckingUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith(
            "vacancyflow"
        ), f"a task would have to import {module}.{name}"
        # Stub out broadcast variable lookups, which only work on a worker.
        return int if name == "_from_id" else super().find_class(module, name)


@pytest.fixture(autouse=True)
def executors_without_the_library(monkeypatch):
    """Check that every query pickles its task functions by value, so executors need not import vacancyflow."""
    original_dumps = CloudPickleSerializer.dumps

    def dumps_with_import_check(self, task):
        pickled = original_dumps(self, task)
        ImportCheckingUnpickler(io.BytesIO(pickled)).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_with_import_check)


def collect_by_id(df, *columns: str) -> dict:
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def test_personal_data(spark, data_dir, texts):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    def build_expected_row(text):
        base_spans = brute_force.find_pii_spans(text)
        counts = Counter(pii_type for pii_type, _, _ in base_spans)
        extra_spans = brute_force.find_embedded_card_spans(
            text
        ) + brute_force.find_token_secret_spans(text)
        spans = sorted(base_spans + extra_spans, key=lambda span: span[1])
        return (
            *(counts[pii_type] for pii_type in brute_force.PII_RULES),
            brute_force.sha256(format_spans(base_spans)),
            format_spans(spans),
        )

    result = queries.personal_data(spark, data_dir)
    actual = collect_by_id(
        result, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )
    assert actual == {
        doc_id: build_expected_row(text) for doc_id, text in texts.items()
    }


def test_packed_pieces(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    expected = set()
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)):
            start = max(0, end - 2048)
            expected.add(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end].tobytes()),
                )
            )
    rows = queries.packed_pieces(spark, data_dir).collect()
    assert sorted(tuple(row[:5]) for row in rows) == sorted(expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / 2048 + 1


def test_quality_verdicts(spark, data_dir, texts):
    result = queries.quality_verdicts(spark, data_dir)
    actual = collect_by_id(
        result,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    for doc_id, text in texts.items():
        signals = brute_force.compute_quality_signals(text)
        failed = signals[0] < 50 or 100 * signals[4] > 50 * signals[0]
        assert actual[doc_id][:6] == (*signals, failed)
        if failed or labels.get(doc_id) is not None:
            assert actual[doc_id][6] == (not failed and labels[doc_id] == 1)


def test_nearest_neighbours(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    }
    rows = queries.nearest_neighbours(spark, data_dir).collect()
    expected = {
        (q, vec_id): score
        for q in vectors
        if q % 100 == 0
        for score, vec_id in brute_force.nearest(vectors, q)
    }
    hits = [row for row in rows if (row.query_id, row.vec_id) in expected]
    assert len(rows) == len(expected) and len(hits) >= 0.98 * len(expected)
    assert all(
        row.score == pytest.approx(expected[row.query_id, row.vec_id], rel=1e-12)
        for row in hits
    )


def test_source_mixture(spark, sample_data):
    result = queries.source_mixture(spark, str(sample_data / "sf0.1")).toPandas()
    result["expected"] = result.n_tokens * result.probability
    assert result.expected.sum() == pytest.approx(result.n_tokens.sum() / 2, rel=1e-4)
    assert result.n_tokens[result.selected].sum() == pytest.approx(
        result.expected.sum(), rel=0.05
    )
    assert result.topic.nunique() == 8 and result.target_miss.max() < 1e-6
    for axis in ("source", "lang", "topic"):
        totals = result.groupby(axis)[["n_tokens", "expected"]].sum()
        target_shares = totals.n_tokens**0.5 / (totals.n_tokens**0.5).sum()
        assert list(totals.expected / totals.expected.sum()) == pytest.approx(
            list(target_shares), abs=1e-4
        )


def test_repeated_windows(spark, data_dir, texts):
    deduped = brute_force.remove_duplicate_ngrams(list(texts.items()), 13)
    word_counts = [len(brute_force.split_words(text)) for text in texts.values()]
    expected = {
        doc_id: (n, n - len(words), brute_force.sha256(" ".join(words)))
        for doc_id, n, words in zip(texts, word_counts, deduped)
    }
    assert (
        collect_by_id(
            queries.repeated_windows(spark, data_dir),
            "n_words",
            "n_removed",
            "kept_sha256",
        )
        == expected
    )


def test_quality_scores(spark, data_dir, texts):
    actual = collect_by_id(
        queries.quality_scores(spark, data_dir), "held_out", "score", "predicted"
    )
    assert {doc_id: row[0] for doc_id, row in actual.items()} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in texts
    }
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in actual.values()
    )
    labels = [
        row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
        if actual[row["doc_id"]][0]
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    actual[row["doc_id"]][2] == label
                    for row in labels
                    if row["quality"] == label
                ]
            )
            >= 0.9
        )


def test_repeated_bytes(spark, data_dir, texts):
    sizes = [len((text or "").encode()) for text in texts.values()]
    expected = {
        doc_id: (size, size - len(deduped), n_spans, brute_force.sha256(deduped))
        for doc_id, size, (deduped, n_spans) in zip(
            texts,
            sizes,
            brute_force.remove_repeated_substrings(list(texts.values()), 400),
        )
    }
    actual = collect_by_id(
        queries.repeated_bytes(spark, data_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "n_shared",
    )
    assert {doc_id: row[:4] for doc_id, row in actual.items()} == expected
    assert [actual[doc_id][4] for doc_id in texts] == brute_force.count_shared_bytes(
        list(texts.values()), 200
    )


def test_near_duplicate_groups(spark, data_dir, texts):
    shingle_sets = {
        doc_id: brute_force.shingles(text) for doc_id, text in texts.items()
    }
    components = brute_force.find_connected_components(
        shingle_sets, brute_force.find_similar_pairs(shingle_sets)
    )
    expected = {
        doc_id: (len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    }
    assert (
        collect_by_id(
            queries.near_duplicate_groups(spark, data_dir), "n_shingles", "component_id"
        )
        == expected
    )


def test_document_languages(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    actual = collect_by_id(
        queries.document_languages(spark, data_dir), "held_out", "lang_pred", "score"
    )
    assert {doc_id: row[0] for doc_id, row in actual.items()} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert all(0 <= score <= 1 for *_, score in actual.values())
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, (held_out, lang, _) in actual.items()
                if held_out
            ]
        )
        >= 0.97
    )
