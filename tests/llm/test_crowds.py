"""Tests for skewed inputs, where a single id or duplicated row makes up most of the table."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted
from tests.llm.samples import documents, make_text
from vacancyflow.llm.blocks import Corpus
from vacancyflow.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from vacancyflow.llm.neighbours import VectorIndex
from vacancyflow.llm.substring_dedup import remove_repeated_windows
from vacancyflow.llm.suffix_dedup import remove_repeated_bytes

BLOCK_BYTES = 8000
NUM_COPIES = 300
BASE_TEXT = make_text(0, 80)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [(7, BASE_TEXT)] * NUM_COPIES + [(8, BASE_TEXT), (9, make_text(9, 80))],
        clashing=False,
    )


def test_duplicate_rows_are_distributed_across_blocks(docs):
    block_counts_df = (
        Corpus.of(docs, block_bytes=BLOCK_BYTES).rows.groupBy("block").count()
    )
    max_block_rows, total_rows = block_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert total_rows == NUM_COPIES + 2 and max_block_rows < NUM_COPIES / 8


def test_results_are_correct_when_duplicates_span_blocks(docs):
    groups_df = JaccardJoin(docs, block_bytes=BLOCK_BYTES).groups()
    assert collect_sorted(groups_df, "doc_id", "component_id") == [
        (7, 7)
    ] * NUM_COPIES + [(8, 7), (9, 9)]
    window_deduped_df = remove_repeated_windows(docs, block_bytes=BLOCK_BYTES)
    assert collect_sorted(window_deduped_df, "doc_id", "n_removed") == [
        (7, 0)
    ] * NUM_COPIES + [(8, 80), (9, 0)]
    byte_deduped_df = remove_repeated_bytes(docs, block_bytes=BLOCK_BYTES)
    num_bytes = len(BASE_TEXT.encode())
    assert collect_sorted(byte_deduped_df, "doc_id", "n_removed") == [
        (7, num_bytes)
    ] * NUM_COPIES + [(8, num_bytes), (9, 0)]


def test_deduplication_keeps_one_row_for_hot_key(docs):
    assert collect_sorted(drop_near_duplicates(docs), "doc_id") == [(7,), (9,)]


def test_vectors_with_same_id_are_distributed_across_shards(spark):
    points = np.random.default_rng(0).normal(size=(400, 4))
    rows = [(0, point) for point in points[:NUM_COPIES].tolist()] + list(
        enumerate(points[NUM_COPIES:].tolist(), 1)
    )
    vectors_df = make_df(spark, rows, "vec_id long, embedding array<double>")
    index = VectorIndex.build(vectors_df, shard_vectors=50)
    assert index.shards.agg(F.max(F.size("ids"))).first()[0] < 100

    distances = np.linalg.norm(points - points[NUM_COPIES], axis=1)
    expected = sorted(
        [
            (distances[:NUM_COPIES].min(), 0),
            *zip(distances[NUM_COPIES + 1 :], range(2, 101)),
        ]
    )[:10]
    actual = index.search(vectors_df.where("vec_id = 1")).orderBy("rank").collect()
    assert [row.vec_id for row in actual] == [vec_id for _, vec_id in expected]
