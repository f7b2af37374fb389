"""Document quality classifier: a small neural network over pooled random-indexing word vectors.

Every word has a sparse random index vector, and its context vector is the sum of its neighbours' index
vectors over the whole corpus (Kanerva et al., 2000). Words are hashed into a fixed number of buckets, so no
word is out of vocabulary and the model size is independent of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyflow.llm.arrays import (
    iter_batch_ranges,
    pack_binary,
    splitmix64,
    split_batches,
    unpack_binary,
)
from vacancyflow.llm.network import Network
from vacancyflow.llm.words import HASH_BASES, Words

HASH_BUCKETS = 2**15
DIMENSIONS = 64
NON_ZEROS = 4
MAX_TRAINING_ROWS = 20_000

# Scale each half of the pooled vector to the weight of one scalar feature so its noise does not dominate those five.
_FEATURE_SCALES = np.array([DIMENSIONS**-0.5] * 2 * DIMENSIONS + [1] * 5)
_STRIPES = 256
_STRIPE_SCHEMA = "stripe int, sums binary"
_BATCH_BYTES = 1024 * 1024
_WORDS_PER_BATCH = 8192


def _build_index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return the dimensions and signs of each bucket's non-zero entries, one row per entry."""
    bits = splitmix64(
        np.arange(1, NON_ZEROS * HASH_BUCKETS + 1, dtype=np.uint64)
    ).reshape(NON_ZEROS, HASH_BUCKETS)
    return (bits % np.uint64(DIMENSIONS)).astype(np.int32), np.where(
        bits >> np.uint64(63), 1, -1
    )


def _hash_words_to_buckets(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(data, offsets)
    return (words.hashes(HASH_BASES[:1])[0] % np.uint64(HASH_BUCKETS)).astype(
        np.int32
    ), words.offsets


def _pack_stripes(sums: np.ndarray) -> pa.RecordBatch:
    stripes = sums.reshape(_STRIPES, -1)
    nonzero = np.flatnonzero(stripes.any(axis=1))
    return pa.record_batch(
        {
            "stripe": nonzero.astype(np.int32),
            "sums": pack_binary(stripes[nonzero], np.arange(len(nonzero) + 1)),
        }
    )


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    dimensions, signs = _build_index_vectors()
    sums = np.zeros(HASH_BUCKETS * DIMENSIONS, np.int64)
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        buckets, offsets = _hash_words_to_buckets(*unpack_binary(batch["text"]))
        has_previous = np.ones(len(buckets) + 1, bool)
        has_previous[offsets] = False
        right_idx = has_previous.nonzero()[0]
        for word, neighbour in (
            (buckets[right_idx - 1], buckets[right_idx]),
            (buckets[right_idx], buckets[right_idx - 1]),
        ):
            for dimension, sign in zip(dimensions, signs):
                np.add.at(
                    sums, word * DIMENSIONS + dimension[neighbour], sign[neighbour]
                )
    yield _pack_stripes(sums)


def _added(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    sums = np.zeros((_STRIPES, HASH_BUCKETS * DIMENSIONS // _STRIPES), np.int64)
    for batch in batches:
        partial_sums = (
            unpack_binary(batch["sums"])[0].view(np.int64).reshape(-1, sums.shape[1])
        )
        for stripe, partial_sum in zip(batch["stripe"].to_pylist(), partial_sums):
            sums[stripe] += partial_sum
    return sums


def build_word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Return each bucket's L2-normalized context vector concatenated with its index vector.

    Tasks compute integer partial sums that are merged by stripe, so the result does not depend on the
    partitioning, and only one `HASH_BUCKETS` by `DIMENSIONS` matrix is collected to the driver.
    """
    partial_sums = docs.select(F.col(text_col).alias("text")).mapInArrow(
        _sum_context_vectors, _STRIPE_SCHEMA
    )
    merged_sums = partial_sums.repartition("stripe").mapInArrow(
        lambda batches: iter([_pack_stripes(_added(batches))]), _STRIPE_SCHEMA
    )
    context_vectors = (
        _added(merged_sums.toArrow().to_batches())
        .reshape(HASH_BUCKETS, DIMENSIONS)
        .astype(np.float64)
    )
    context_vectors /= np.maximum(
        np.linalg.norm(context_vectors, axis=1, keepdims=True), 1
    )
    index_vectors = np.zeros((HASH_BUCKETS, DIMENSIONS))
    for dimension, sign in zip(*_build_index_vectors()):
        index_vectors[np.arange(HASH_BUCKETS), dimension] += sign / NON_ZEROS**0.5
    return np.hstack([context_vectors, index_vectors]).astype(np.float32)


def compute_pooled_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Compute each text's mean word vector, the norms of its context and index halves, and the log word count.

    Mean pooling ignores word order, so the mean dot product of adjacent word vectors is also included for each half.
    """
    data, offsets = unpack_binary(texts)
    sums = np.zeros((len(texts), 2, DIMENSIONS))
    dot_products = np.zeros((len(texts), 2))
    word_counts = np.zeros((len(texts), 1))
    vector_halves = vectors.reshape(HASH_BUCKETS, 2, DIMENSIONS)
    for start_row, end_row in iter_batch_ranges(offsets, _BATCH_BYTES):
        buckets, word_offsets = _hash_words_to_buckets(
            data[offsets[start_row] : offsets[end_row]],
            offsets[start_row : end_row + 1] - offsets[start_row],
        )
        word_counts[start_row:end_row, 0] = np.diff(word_offsets)
        for row, start, end in zip(
            range(start_row, end_row),
            word_offsets[:-1].tolist(),
            word_offsets[1:].tolist(),
        ):
            for chunk_start in range(start, end, _WORDS_PER_BATCH):
                chunk_vectors = vector_halves.take(
                    buckets[chunk_start : min(end, chunk_start + _WORDS_PER_BATCH + 1)],
                    axis=0,
                )
                sums[row] += chunk_vectors[:_WORDS_PER_BATCH].sum(axis=0)
                dot_products[row] += np.einsum(
                    "whd,whd->h", chunk_vectors[:-1], chunk_vectors[1:]
                )
    means = sums / np.maximum(word_counts, 1)[:, None]
    coherence = dot_products / np.maximum(word_counts - 1, 1)
    return np.hstack(
        [
            means.reshape(-1, 2 * DIMENSIONS),
            np.linalg.norm(means, axis=2),
            coherence,
            np.log1p(word_counts),
        ]
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A quality model made of word vectors and a neural network. Scores depend only on the text."""

    vectors: np.ndarray
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        id_col: str = "doc_id",
        text_col: str = "text",
        training_rows: int = MAX_TRAINING_ROWS,
    ) -> "QualityClassifier":
        """Fit word vectors on all `docs` and train the network on at most `training_rows` labelled documents.

        Rows are sampled by id hash. Null ids and labels other than 0 and 1 are ignored. An id with conflicting
        labels gets label 0, and one with several texts is deduplicated. Without labels every text scores 0.5.
        """
        vectors = build_word_vectors(docs, text_col)
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features = pack_binary(
                    compute_pooled_features(batch["text"], broadcast_vectors.value),
                    np.arange(len(batch) + 1),
                )
                yield batch.select(["id", "label"]).append_column("features", features)

        valid_labels = labels.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(label_col).cast("int").alias("label"),
        )
        valid_labels = (
            valid_labels.where("id IS NOT NULL AND label IN (0, 1)")
            .groupBy("id")
            .agg(F.min("label").alias("label"))
        )
        sample = valid_labels.orderBy(F.xxhash64("id"), "id").limit(training_rows)
        texts = docs.select(
            F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
        )
        features_df = texts.join(F.broadcast(sample), "id").mapInArrow(
            extract_features, "id long, label int, features binary"
        )
        training_data = (
            features_df.groupBy("id", "label")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("id")
        )
        features = (
            unpack_binary(training_data["features"])[0]
            .view(np.float64)
            .reshape(-1, len(_FEATURE_SCALES))
        )
        return cls(
            vectors,
            Network.fit(features, training_data["label"].to_numpy(), _FEATURE_SCALES),
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a `score` column with the predicted probability, from 0 to 1, that the text has label 1.

        Each row is scored independently on its full text, so duplicates get equal scores. Empty input gives empty
        output. Null text is treated as empty. Other columns pass through, but an existing `score` is overwritten.
        """
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(self.vectors)
        network = self.network

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(
                    compute_pooled_features(texts, broadcast_vectors.value)
                )
            )

        return docs.withColumn("score", predict_probability(F.col(text_col)))
