"""Approximate nearest neighbour search with one HNSW graph per shard and the per-shard results merged in Spark."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancyflow.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64
from vacancyflow.llm.hnsw import Graph
from vacancyflow.operators.ranks import top_per_group
from vacancyflow.storage import materialize_iteration

VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 4096
DEGREE = 16
BUILD_BEAM = 64
SEARCH_BEAM = 128

# Duplicate vectors in a shard share one node. The ids of node n are `ids[id_offsets[n]:id_offsets[n + 1]]`.
_SHARDS_SCHEMA = (
    "dimension int, shard long, degree int, layer_sizes array<long>, neighbours array<int>, "
    "vectors array<double>, ids array<long>, id_offsets array<long>"
)
_ARRAY_COLUMNS = ("layer_sizes", "neighbours", "vectors", "ids", "id_offsets")


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return distinct (`id`, `vector`, `dimension`) rows with a non-null id and a finite, non-zero vector."""
    typed_df = df.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = typed_df.where(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return valid_df.distinct().withColumn("dimension", F.size("vector"))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _part(count: int) -> Column:
    return F.pmod(F.xxhash64("id", "vector"), F.lit(count))


def _build_shard(table: pa.Table, degree: int, beam: int) -> pa.Table:
    """Build a shard's graph from deduplicated vectors, so duplicates cannot fill each other's neighbour lists."""
    table = table.sort_by("id")
    ids = table["id"].to_numpy()
    vectors, first_indices, nodes = np.unique(
        _to_matrix(table), axis=0, return_index=True, return_inverse=True
    )
    permutation = np.argsort(
        splitmix64(ids[first_indices].view(np.uint64)), kind="stable"
    )
    node_id_pairs = np.unique(
        np.column_stack([np.argsort(permutation)[nodes], ids]), axis=0
    )
    graph = Graph.build(vectors[permutation], degree, beam)
    arrays = {
        "layer_sizes": graph.layer_sizes,
        "neighbours": graph.neighbours,
        "vectors": graph.vectors.ravel(),
        "ids": node_id_pairs[:, 1],
        "id_offsets": lengths_to_offsets(np.bincount(node_id_pairs[:, 0])),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    key_columns = {name: table[name][:1] for name in ("dimension", "shard")}
    return pa.table(
        {**key_columns, "degree": pa.array([degree], pa.int32()), **list_columns}
    )


class _Shard:
    """A deserialized index shard that can be reused across query batches."""

    def __init__(self, row: pa.StructScalar):
        arrays = {name: row[name].values.to_numpy() for name in _ARRAY_COLUMNS}
        vectors = arrays["vectors"].reshape(-1, row["dimension"].as_py())
        self._graph = Graph(
            vectors, arrays["layer_sizes"], arrays["neighbours"], row["degree"].as_py()
        )
        self._ids = arrays["ids"]
        self._bounds = arrays["id_offsets"]

    def answer(self, queries: pa.Table, count: int, beam: int) -> pa.RecordBatch:
        query_vectors = _to_matrix(queries)
        offsets = self._bounds
        results = []
        candidates = self._graph.search(query_vectors, max(beam, count + 1))
        for query_id, query_vector, nodes in zip(
            queries["id"].to_numpy(), query_vectors, candidates
        ):
            nodes = nodes[nodes >= 0]
            # Ties are broken by ascending id, so only a node's first `count + 1` ids can be among the nearest.
            id_counts = np.minimum(offsets[nodes + 1] - offsets[nodes], count + 1)
            ids = self._ids[concat_ranges(offsets[nodes], id_counts)]
            distances = np.sqrt(
                np.square(self._graph.vectors[nodes] - query_vector).sum(axis=1)
            ).repeat(id_counts)
            order = np.lexsort((ids, distances))
            order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
            top_k = order[ids[order] != query_id][:count]
            results.append(
                (np.full(len(top_k), query_id), ids[top_k], distances[top_k])
            )
        return pa.record_batch(
            dict(
                zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
            )
        )


def _search(
    batches: Iterator[pa.RecordBatch], count: int, beam: int
) -> Iterator[pa.RecordBatch]:
    """Search the shards in a partition. Each shard must appear once, followed by its query blocks."""
    loaded_key, shard = None, None
    for dimension, shard_id, index, queries in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        if index.is_valid:
            loaded_key = (dimension, shard_id)
            shard = _Shard(index)
        elif loaded_key == (dimension, shard_id):
            yield shard.answer(pa.Table.from_struct_array(queries.values), count, beam)


@dataclass(frozen=True)
class VectorIndex:
    """A vector index stored as one row of flat arrays per shard. `shards` can be saved as Parquet and reloaded."""

    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        shard_vectors: int = VECTORS_PER_SHARD,
        degree: int = DEGREE,
        beam: int = BUILD_BEAM,
    ) -> "VectorIndex":
        """Build the index, sharding by a hash of both id and vector to avoid skew when many rows share either.

        Rows are skipped if the id is null or the vector is null, empty, all zeros, or contains a null or
        non-finite value. Other columns are ignored. Empty input produces an empty index.
        """
        valid_df = _select_valid_vectors(vectors_df, key, vector)
        shard_count = max(1, math.ceil(vectors_df.count() / shard_vectors))
        grouped = (
            valid_df.withColumn("shard", _part(shard_count))
            .repartition(4 * shard_count, "shard")
            .groupBy("dimension", "shard")
        )
        return cls(
            materialize_iteration(
                grouped.applyInArrow(
                    lambda shard: _build_shard(shard, degree, beam), _SHARDS_SCHEMA
                ),
                "index",
            )
        )

    def search(
        self,
        queries_df: DataFrame,
        count: int = 10,
        key: str = "vec_id",
        vector: str = "embedding",
        beam: int = SEARCH_BEAM,
        block_queries: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return up to `count` approximate nearest neighbours per query as (`query_id`, `rank`, `vec_id`, `score`).

        The score is the double-precision Euclidean distance, with ties broken by ascending id. Queries are
        filtered as in `build`, compared only with vectors of the same dimension, and never match their own id.
        Results are deduplicated by id, keeping the minimum distance. Each shard is shuffled and loaded once, and
        queries are streamed to it in blocks of about `block_queries`.
        """
        block_count = max(1, math.ceil(queries_df.count() / block_queries))
        shard_count = (self.shards.agg(F.max("shard")).first()[0] or 0) + 1
        grouped = _select_valid_vectors(queries_df, key, vector).groupBy(
            "dimension", _part(block_count)
        )
        blocks_df = grouped.agg(
            F.collect_list(F.struct("id", "vector")).alias("queries")
        ).select("dimension", "queries")
        replicated_df = blocks_df.withColumn(
            "shard",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shard_count - 1))),
        )
        keys = ("dimension", "shard")
        combined_df = self.shards.select(
            *keys, F.struct("*").alias("index")
        ).unionByName(replicated_df, allowMissingColumns=True)
        sorted_df = combined_df.repartition(
            2 * shard_count, *keys
        ).sortWithinPartitions(*keys, F.isnull("index"))
        candidates_df = sorted_df.mapInArrow(
            partial(_search, count=count, beam=beam),
            "query_id long, vec_id long, score double",
        )
        deduplicated_df = candidates_df.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        nearest_df = top_per_group(
            deduplicated_df, ["query_id"], ["score", "vec_id"], count
        )
        return nearest_df.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )
