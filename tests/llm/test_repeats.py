"""Tests for word n-gram and byte-level substring deduplication."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_sorted
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    replace_words,
    make_edge_case_documents,
    make_text,
)
from vacancyflow.llm import blocks
from vacancyflow.llm.arrays import lengths_to_offsets
from vacancyflow.llm.substring_dedup import remove_repeated_windows
from vacancyflow.llm.suffix_array import build_suffix_arrays
from vacancyflow.llm.suffix_dedup import remove_repeated_bytes


def make_repetitive_documents() -> list[tuple[int, str]]:
    """Generate equal parts texts sharing a passage, exact or near duplicates, and small-vocabulary texts."""
    rng = random.Random(8)
    passage = make_text(20, 90)
    base_text = make_text(21, 200)
    texts = [
        f"{make_text(100 + n, n % 7)} {passage} {make_text(200 + n % 9, 20)}"
        for n in range(40)
    ]
    texts += [base_text] * 15 + [
        replace_words(base_text, rng.randrange(200)) for _ in range(25)
    ]
    texts += [
        "".join(rng.choices(["a", "b", "ab ", "é "], k=rng.randrange(150)))
        for _ in range(40)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.fixture(autouse=True)
def many_buckets(monkeypatch):
    monkeypatch.setattr(blocks, "_BUCKET_ENTRIES", 1000)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.one_of(st.binary(max_size=30), st.text("ab\0", max_size=60).map(str.encode)),
        max_size=5,
    )
)
def test_suffix_arrays_are_sorted(texts):
    offsets = lengths_to_offsets(np.array([len(text) for text in texts], np.int64))
    actual = build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets)
    suffixes = [
        (n, text[i:], offsets[n] + i)
        for n, text in enumerate(texts)
        for i in range(len(text))
    ]
    assert actual.tolist() == [position for _, _, position in sorted(suffixes)]


@pytest.mark.parametrize("window", [3, 13])
def test_ngram_dedup_matches_brute_force(spark, window):
    rows = make_edge_case_documents() + make_repetitive_documents()
    result = remove_repeated_windows(
        documents(spark, rows), window, block_bytes=20_000
    ).collect()
    actual = [
        (row.doc_id, row.n_words - row.n_removed, brute_force.split_words(row.text))
        for row in result
    ]
    expected = [
        (doc_id, len(words), words)
        for (doc_id, _), words in zip(
            rows, brute_force.remove_duplicate_ngrams(rows, window)
        )
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_ngram_dedup_merges_overlapping_spans_and_preserves_whitespace(spark):
    rows = [(1, "a b c d a b c"), (2, "x\na b c\nd y\tb c d"), (3, "a b"), (4, "A b c")]
    result = (
        remove_repeated_windows(documents(spark, rows), 3).orderBy("doc_id").collect()
    )
    assert [row.text for row in result] == ["a b c d a b c", "x\ny\t", "a b", "A b c"]
    assert [tuple(span) for span in result[1].removed] == [(1, 5), (6, 9)]


@pytest.mark.parametrize(
    ("length", "part_segments"), [(400, 32), (400, 2), (17, 4), (100, 10**6)]
)
def test_byte_dedup_matches_brute_force_regardless_of_anchor_partitioning(
    spark, length, part_segments
):
    rows = make_edge_case_documents() + make_repetitive_documents()
    result = remove_repeated_bytes(
        documents(spark, rows), length, block_bytes=20_000, part_segments=part_segments
    )
    actual = [
        (row.doc_id, bytes(row.kept), len(row.removed), row.n_bytes - row.n_removed)
        for row in result.collect()
    ]
    deduped = brute_force.remove_repeated_substrings([text for _, text in rows], length)
    expected = [
        (doc_id, data, n_spans, len(data))
        for (doc_id, _), (data, n_spans) in zip(rows, deduped)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    ("length", "passage", "part_segments"), [(400, 200, 32), (400, 200, 2), (60, 17, 4)]
)
def test_short_cross_document_matches_are_reported_but_not_removed(
    spark, length, passage, part_segments
):
    repeated_line = make_text(22, 45)
    rows = (
        make_edge_case_documents()
        + make_repetitive_documents()
        + [(90, f"{repeated_line}\n" * 9), (91, f"{make_text(23, 80)} " * 2)]
    )
    docs = documents(spark, rows)
    texts = [text for _, text in rows]
    result = remove_repeated_bytes(
        docs, length, "doc_id", "text", 20_000, part_segments, passage
    ).collect()
    actual = [
        (row.doc_id, (bytes(row.kept), len(row.removed)), row.n_shared)
        for row in result
    ]
    doc_ids = [doc_id for doc_id, _ in rows]
    expected = zip(
        doc_ids,
        brute_force.remove_repeated_substrings(texts, length),
        brute_force.count_shared_bytes(texts, passage),
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(
        row.n_shared == sum(span.end - span.start for span in row.shared)
        for row in result
    )


def test_repeated_substring_must_reach_min_length_within_one_document(spark):
    at_threshold = make_text(30, 99).replace("é", "e")[:400]
    below_threshold = make_text(31, 99).replace("é", "e")[:399]
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        at_threshold[:200],
        at_threshold[200:],
        "z" * 400,
        "y" * 401,
    ]
    actual = collect_sorted(
        remove_repeated_bytes(documents(spark, enumerate(texts))), "doc_id", "n_removed"
    )
    assert [n_removed for _, n_removed in actual] == [400, 400, 0, 0, 0, 0, 0, 401]


@pytest.mark.parametrize("operator", [remove_repeated_windows, remove_repeated_bytes])
def test_dedup_handles_empty_input_and_null_or_empty_text(spark, operator):
    assert operator(documents(spark, [])).isEmpty()
    assert collect_sorted(
        operator(documents(spark, [(1, None), (2, "")])), "doc_id", "n_removed"
    ) == [(1, 0), (2, 0)]
