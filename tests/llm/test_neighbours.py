import math
import re

import numpy as np

from tests.builders import make_df, collect_sorted
from tests.llm import brute_force
from vacancyflow.llm.hnsw import Graph
from vacancyflow.llm.neighbours import VectorIndex


def make_embeddings_df(spark, rows):
    return make_df(spark, rows, "vec_id long, embedding array<double>").selectExpr(
        "*", "'x' AS shard", "'x' AS id"
    )


def test_hnsw_graph_stores_layers_in_flat_array_and_meets_recall_target():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 24))
    queries = rng.normal(size=(40, 24))
    graph = Graph.build(vectors, degree=8, beam=48)
    assert (
        graph.layer_sizes.tolist() == [1500, 187, 23, 2] and graph.neighbours.ndim == 1
    )
    assert all(
        graph.layer(level).max() < size for level, size in enumerate(graph.layer_sizes)
    )
    expected = np.linalg.norm(vectors - queries[:, None], axis=2).argsort(axis=1)[
        :, :10
    ]
    assert (
        np.mean(
            [
                np.isin(row, actual[:10])
                for row, actual in zip(expected, graph.search(queries, 64))
            ]
        )
        >= 0.95
    )


def test_sharded_search_meets_recall_target_with_many_duplicates(spark, tmp_path):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1800, 16))
    matrix[::3] = matrix[0]
    matrix[1::6] = matrix[1] + rng.normal(size=(300, 16)) * 1e-4
    vectors = dict(enumerate(matrix.tolist()))
    df = make_embeddings_df(spark, vectors.items())
    VectorIndex.build(df, shard_vectors=500).shards.write.parquet(
        str(tmp_path / "index")
    )
    index = VectorIndex(spark.read.parquet(str(tmp_path / "index")))
    actual = set(
        collect_sorted(
            index.search(df.where("vec_id % 50 = 0"), block_queries=10),
            "query_id",
            "rank",
            "vec_id",
        )
    )
    nearest = {
        query_id: brute_force.nearest(vectors, query_id)
        for query_id in range(0, 1800, 50)
    }
    expected = {
        (query_id, rank, vec_id)
        for query_id, top_k in nearest.items()
        for rank, (_, vec_id) in enumerate(top_k, 1)
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.97 * len(
        expected
    )


def test_shards_are_shuffled_once_regardless_of_query_block_count(spark, capsys):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(2400, 16)).tolist()))
    df = make_embeddings_df(spark, vectors.items())
    result = VectorIndex.build(df, shard_vectors=200).search(
        df.where("vec_id % 50 = 0"), block_queries=3
    )
    result.explain("formatted")
    plan_nodes = re.findall(
        r"^\(\d+\) (Exchange|Generate)\n(Input .*)",
        capsys.readouterr().out,
        re.MULTILINE,
    )
    assert [
        node for node, columns in plan_nodes if re.search("index#|neighbours#", columns)
    ] == ["Exchange"]
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 2400, 50)
        for _, vec_id in brute_force.nearest(vectors, query_id)
    }
    assert len(
        expected.intersection(collect_sorted(result, "query_id", "vec_id"))
    ) >= 0.97 * len(expected)


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (2, [9.0, 9.0]),
        (None, [1.0, 0.0]),
    ]
    df = make_embeddings_df(
        spark, [*rows, (4, [1.0, 0.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    result = VectorIndex.build(df).search(df.where("vec_id = 0 OR vec_id > 3"))
    assert collect_sorted(result) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0)]
    assert VectorIndex.build(make_embeddings_df(spark, [])).search(df).isEmpty()
