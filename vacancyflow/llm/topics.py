"""Unsupervised topic clustering: k-means over feature-hashed sketches of each document's vocabulary.

A document's vocabulary is mostly determined by its language. Sketches are therefore mean-centred per language
before clustering, so that clusters reflect how a document differs from others in the same language.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancyflow.llm.arrays import iter_batch_ranges, flag_changes, unpack_binary
from vacancyflow.llm.columns import null_to_empty
from vacancyflow.llm.words import HASH_BASES, Words, lower_ascii

NUM_TOPICS = 8
MAX_LANGUAGES = 10_000

_SKETCH_DIMENSIONS = 128
_QUANTIZATION_SCALE = 127
_BATCH_BYTES = 256 * 1024


def _compute_sketches(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and a normalized int8 sketch of its distinct words (signed feature hashing)."""
    words = Words.of(lower_ascii(data), offsets)
    hashes = (words.hashes(HASH_BASES[:1])[0] >> np.uint64(32)).astype(np.int64)
    doc_word_keys = np.sort(
        (np.arange(len(words.counts)) << 32).repeat(words.counts) + hashes
    )
    doc_word_keys = doc_word_keys[flag_changes(doc_word_keys)]
    signs = np.where(doc_word_keys & _SKETCH_DIMENSIONS, 1.0, -1.0)
    sums = np.bincount(
        (doc_word_keys >> 32) * _SKETCH_DIMENSIONS + doc_word_keys % _SKETCH_DIMENSIONS,
        signs,
        len(words.counts) * _SKETCH_DIMENSIONS,
    ).reshape(-1, _SKETCH_DIMENSIONS)
    normalized = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    return words.counts, np.rint(normalized * _QUANTIZATION_SCALE).astype(np.int8)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * _SKETCH_DIMENSIONS, matrix.ravel()
    )


def _profiles(texts: pa.Array) -> pa.StructArray:
    batch_ranges = iter_batch_ranges(unpack_binary(texts)[1], _BATCH_BYTES)
    counts, sketches = zip(
        *(
            _compute_sketches(*unpack_binary(texts.slice(start, end - start)))
            for start, end in batch_ranges
        )
    )
    return pa.StructArray.from_arrays(
        [np.concatenate(counts), _lists(np.vstack(sketches))], ["n_words", "sketch"]
    )


def word_profile(text: Column) -> Column:
    """Return a struct with the full text's `n_words` and vocabulary `sketch`. Null text is treated as empty."""

    @F.arrow_udf("struct<n_words: long, sketch: array<tinyint>>")
    def compute_profiles(texts: pa.Array) -> pa.Array:
        return _profiles(texts)

    return compute_profiles(text)


@dataclass(frozen=True)
class TopicModel:
    """Per-language mean sketches and topic centroids. The last row of `means` is zeros, for unseen languages."""

    languages: tuple[str, ...]
    means: np.ndarray
    centres: np.ndarray

    def centred(self, sketches: pa.Array, languages: pa.Array) -> np.ndarray:
        """Subtract the language mean from each sketch and undo the quantization scaling."""
        language_indices = pc.index_in(
            languages, pa.array(self.languages, languages.type)
        ).fill_null(len(self.languages))
        return (
            sketches.flatten().to_numpy().reshape(-1, _SKETCH_DIMENSIONS)
            - self.means[language_indices.to_numpy()]
        ) / _QUANTIZATION_SCALE

    def topic(self, content: Column, lang: Column) -> Column:
        """Return the nearest topic's label ("topic0", "topic1", ...) for a sketch or text. Ties go to the lowest index.

        Text is sketched inside the same UDF, because chaining two UDFs would need two Python workers per task.
        """

        @F.arrow_udf("long")
        def find_nearest_centroid(contents: pa.Array, languages: pa.Array) -> pa.Array:
            sketches = (
                contents
                if pa.types.is_list(contents.type)
                else _profiles(contents).field("sketch")
            )
            features = self.centred(sketches, languages)
            return pa.array(
                np.argmin(
                    [
                        np.square(features - centroid).sum(axis=1)
                        for centroid in self.centres
                    ],
                    axis=0,
                )
            )

        return F.concat(
            F.lit("topic"), find_nearest_centroid(content, null_to_empty(lang))
        )


def fit_topic_model(
    profiles_df: DataFrame, num_topics: int = NUM_TOPICS, seed: int = 0
) -> TopicModel:
    """Fit a k-means topic model on all rows of a materialized table with `sketch` and `lang` columns.

    Null is treated as a language. If the input is empty, or sketches are identical within every language, the
    model has a single topic.
    """
    language_stats_df = profiles_df.groupBy(null_to_empty("lang").alias("lang")).agg(
        Summarizer.mean(array_to_vector(F.col("sketch"))).alias("mean"),
        (F.min(F.xxhash64("sketch")) < F.max(F.xxhash64("sketch"))).alias("varies"),
    )
    language_stats = sorted(language_stats_df.limit(MAX_LANGUAGES + 1).collect())
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    zero_vector = np.zeros((1, _SKETCH_DIMENSIONS))
    means = np.vstack([*(row.mean.toArray() for row in language_stats), zero_vector])
    model = TopicModel(tuple(row.lang for row in language_stats), means, zero_vector)
    if num_topics < 2 or not any(row.varies for row in language_stats):
        return model

    @F.arrow_udf("array<double>")
    def centre_sketches(sketches: pa.Array, languages: pa.Array) -> pa.Array:
        return _lists(model.centred(sketches, languages))

    features_df = profiles_df.select(
        array_to_vector(centre_sketches("sketch", null_to_empty("lang"))).alias(
            "features"
        )
    )
    kmeans_model = KMeans(k=num_topics, seed=seed, maxIter=10).fit(features_df)
    return replace(model, centres=np.array(kmeans_model.clusterCenters()))
