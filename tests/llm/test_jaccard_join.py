import random
from collections import Counter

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
from vacancyflow.llm.divide_skip import InvertedIndex
from vacancyflow.llm.jaccard_join import JaccardJoin, drop_near_duplicates

TOKEN_SETS = st.sets(st.integers(0, 25), min_size=1)


def make_near_duplicate_texts() -> list[str]:
    """Generate a near-duplicate cluster, borderline templated texts, a chain, and pairs straddling the threshold."""
    rng = random.Random(6)
    base_text = make_text(1, 150)
    chain_words = make_text(2, 400).split()
    prefix_words = make_text(3, 104).split()
    texts = [
        replace_words(base_text, *rng.sample(range(150), rng.randint(0, 5)))
        for _ in range(60)
    ]
    texts += [
        f"{make_text(4, 100)} {make_text(50 + n % 20, 8 + n % 25)}" for n in range(40)
    ]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 12)]
    texts += [" ".join(prefix_words[:count]) for count in (104, 84, 67)] + [
        "a b",
        "A  b",
        "b a",
        "a b c d e",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return texts


@pytest.fixture(autouse=True)
def many_buckets(monkeypatch):
    monkeypatch.setattr(blocks, "_BUCKET_ENTRIES", 1000)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(TOKEN_SETS, min_size=1, max_size=30),
    TOKEN_SETS,
    st.integers(1, 12),
    st.integers(1, 3),
)
def test_divide_skip_returns_all_matching_sets_with_overlap(
    token_sets, query, min_overlap, stride
):
    index = InvertedIndex([np.array(list(tokens)) for tokens in token_sets])
    matches = index.search(
        np.array(list(query)), min_overlap, lambda set_id: -(-set_id // stride) * stride
    )
    overlaps = [
        (set_id, len(tokens & query)) for set_id, tokens in enumerate(token_sets)
    ][::stride]
    assert list(matches) == [
        (set_id, overlap) for set_id, overlap in overlaps if overlap >= min_overlap
    ]


@pytest.mark.parametrize("tile_sets", [2, 128])
def test_groups_and_pairs_match_brute_force_regardless_of_tile_size(spark, tile_sets):
    texts = dict(enumerate(make_near_duplicate_texts()))
    shingle_sets = {
        doc_id: brute_force.shingles(text) for doc_id, text in texts.items()
    }
    pairs = brute_force.find_similar_pairs(shingle_sets)
    components = brute_force.find_connected_components(shingle_sets, pairs)
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    join = JaccardJoin(
        documents(spark, texts.items()), block_bytes=10_000, tile_sets=tile_sets
    )
    assert sorted(collect_sorted(join.groups())) == [
        (doc_id, len(shingles), canonical_ids[shingles], components[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]
    canonical_pairs = {
        pair: similarity
        for pair, similarity in pairs.items()
        if set(pair) <= set(canonical_ids.values())
    }
    assert sorted(collect_sorted(join.pairs())) == sorted(
        (*pair, similarity) for pair, similarity in canonical_pairs.items()
    )


@pytest.fixture
def met(monkeypatch) -> list[int]:
    """Record the number of distinct sets searched by each `JaccardJoin._connect` call."""
    counts = []
    original_connect = JaccardJoin._connect

    def connect_spy(self, roles, sets):
        counts.append(roles.select("node").distinct().count())
        return original_connect(self, roles, sets)

    monkeypatch.setattr(JaccardJoin, "_connect", connect_spy)
    return counts


def test_templated_pages_below_threshold_skip_full_cell_search(spark, met):
    # The template has 200 shingles, so two pages match if their unique suffixes total at most 50 words.
    suffix_lengths = [10] * 20 + [40] + [41, 45] * 40
    rows = [
        (doc_id, f"{make_text(0, 204)} {doc_id} {make_text(doc_id, suffix_length - 1)}")
        for doc_id, suffix_length in enumerate(suffix_lengths, 1)
    ]
    groups_df = JaccardJoin(documents(spark, rows), tile_sets=4).groups()
    assert dict(collect_sorted(groups_df, "doc_id", "component_id")) == {
        doc_id: 1 if doc_id <= 21 else doc_id for doc_id, _ in rows
    }
    assert met == [len(rows), 0]


def test_second_pass_searches_only_matching_pages_with_variable_slots(spark, met):
    rng = random.Random(3)
    pages = [
        " ".join(f"w{i}v{rng.randrange(3) if i % 5 == 2 else ''}" for i in range(100))
        for _ in range(400)
    ]
    texts = dict(enumerate(pages + [replace_words(page, 52) for page in pages[:10]]))
    shingle_sets = {
        doc_id: brute_force.shingles(text) for doc_id, text in texts.items()
    }
    groups_df = JaccardJoin(documents(spark, texts.items()), tile_sets=4).groups()
    expected = brute_force.find_connected_components(
        shingle_sets, brute_force.find_similar_pairs(shingle_sets)
    )
    assert dict(collect_sorted(groups_df, "doc_id", "component_id")) == expected
    assert 0 < met[1] <= 30


def test_link_counts_match_brute_force_including_edge_cases(spark):
    rows = [*make_edge_case_documents(), *enumerate(make_near_duplicate_texts(), 100)]
    shingle_sets = {
        row_index: brute_force.shingles(text)
        for row_index, (_, text) in enumerate(rows)
    }
    degrees = Counter(
        row_index
        for pair in brute_force.find_similar_pairs(shingle_sets)
        for row_index in pair
    )
    link_counts_df = JaccardJoin(documents(spark, rows), tile_sets=16).link_counts()
    expected = [
        (doc_id, degrees[row_index]) for row_index, (doc_id, _) in enumerate(rows)
    ]
    assert collect_sorted(link_counts_df, "doc_id", "n_links") == sorted(
        expected, key=repr
    )
    assert JaccardJoin(documents(spark, [])).link_counts().isEmpty()


def test_assigns_group_to_every_edge_case_row(spark):
    actual = collect_sorted(
        JaccardJoin(documents(spark, make_edge_case_documents())).groups(),
        "doc_id",
        "component_id",
    )
    component_roots = [
        (doc_id, doc_id) for doc_id in (1, 2, 3, 4, 6, 8, -9, 2**62, 11, 12)
    ]
    assert actual == sorted(
        [*component_roots, (5, 5), (5, 5), (7, 5), (8, 5), (None, 5), (None, -9)],
        key=repr,
    )
    assert JaccardJoin(documents(spark, [])).groups().isEmpty()


def test_keeps_one_unmodified_row_per_group(spark):
    docs = documents(spark, make_edge_case_documents())
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        -9,
        1,
        2,
        3,
        4,
        5,
        6,
        8,
        11,
        12,
        2**62,
    ]
    assert set(deduped_df.collect()) <= set(docs.collect())


def test_keeps_dissimilar_texts_with_null_or_duplicate_ids(spark):
    base_text = make_text(1, 120)
    unique_rows = [
        (1, base_text),
        (2, f"z {make_text(2, 80)}"),
        (3, make_text(3, 80)),
        (3, make_text(4, 80)),
    ]
    unique_rows += [(None, make_text(5, 80)), (None, make_text(6, 80))]
    duplicate_rows = [
        (2, f"a {base_text}"),
        (None, base_text),
        (None, make_text(5, 80)),
        (3, make_text(4, 80)),
    ]
    deduped_df = drop_near_duplicates(documents(spark, duplicate_rows + unique_rows))
    assert collect_sorted(deduped_df, "doc_id", "text") == sorted(unique_rows, key=repr)
