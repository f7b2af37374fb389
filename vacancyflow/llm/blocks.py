"""Corpus-wide aggregation of text fingerprints, for operators that compare every document with all others.

A corpus has about as many fingerprints as words, which is too many to shuffle as one row each. Documents
are therefore hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its fingerprints and
sends the distinct ones to their hash buckets as packed arrays. Each bucket merges the partial aggregates from
all blocks and responds to each block in request order, so positions never need to be shuffled.

Even a hot fingerprint that makes up a third of the corpus costs only one entry per block. Blocks depend only
on row content, so a task retried after executor loss produces the same bytes. Duplicate texts are distributed
by their IDs, and fully duplicate rows by materialized row IDs. Documents are never split, so task memory
grows with the longest document.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyflow.llm.arrays import (
    flag_changes,
    factorize,
    lengths_to_offsets,
    pack_binary,
    release_memory,
    runs_from_flags,
    unpack_binary,
)
from vacancyflow.storage import materialize_iteration

BLOCK_BYTES = 3 * 1024 * 1024
MAX_ID = np.iinfo(np.int64).max

_BUCKET_ENTRIES = 2_000_000
_ROW_BYTES = 64
_BLOCKS_PER_TASK = 8

Context = TypeVar("Context")


@dataclass(frozen=True)
class Block:
    """One block's documents in deterministic order, with their UTF-8 texts concatenated in `data`."""

    number: int
    ids: pa.Array
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Block":
        """Build a block from its rows, sorted by ID (nulls last) and then by text."""
        release_memory()
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(
            rows["block"][0].as_py(),
            rows["doc_id"].combine_chunks(),
            *unpack_binary(rows["text"]),
        )

    def addresses(self, positions: np.ndarray) -> np.ndarray:
        """Convert row or byte positions within this block to addresses that are unique across the corpus."""
        return (self.number << 32) + positions.astype(np.int64)

    def without(self, removed: np.ndarray) -> pa.Array:
        """Return each text as binary, dropping the bytes flagged in the `removed` mask."""
        kept_indices = np.flatnonzero(~removed)
        return pack_binary(
            self.data[kept_indices], np.searchsorted(kept_indices, self.offsets)
        )


def group_spans_by_document(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Group a block's sorted spans into one list per document, with positions relative to the document start."""
    bounds = np.searchsorted(starts, offsets)
    doc_starts = offsets[:-1].repeat(np.diff(bounds))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(bounds.astype(np.int32), spans)


class Reducer(NamedTuple):
    """A commutative, associative operation for aggregating a fingerprint's values, with its identity element."""

    combine: np.ufunc
    neutral: int


SUM = Reducer(np.add, 0)
MIN = Reducer(np.minimum, MAX_ID)


class FingerprintOccurrences(NamedTuple):
    """Fingerprint occurrences, each with a key, a second hash that selects the bucket, and one value per reducer."""

    keys: np.ndarray
    routes: np.ndarray
    values: Sequence[np.ndarray]


def _reduce_by_group(
    groups: np.ndarray,
    count: int,
    columns: Sequence[np.ndarray],
    reducers: Sequence[Reducer],
) -> np.ndarray:
    totals = np.empty((count, len(reducers)), np.int64)
    for i, (values, reducer) in enumerate(zip(columns, reducers)):
        total = np.full(count, reducer.neutral, np.int64)
        reducer.combine.at(total, groups, values)
        totals[:, i] = total
    return totals


class _BlockAggregates:
    """A block's distinct fingerprints and their partial aggregates, sorted by bucket."""

    def __init__(
        self,
        occurrences: FingerprintOccurrences,
        reducers: Sequence[Reducer],
        bucket_count: int,
    ):
        codes, first_idx = factorize(occurrences.keys)
        keys = occurrences.keys[first_idx]
        buckets = (occurrences.routes[first_idx] % np.uint64(bucket_count)).astype(
            np.min_scalar_type(bucket_count)
        )
        order = np.argsort(buckets, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        self.of_mark = inverse_order[codes]
        self.keys = keys[order]
        self.buckets = buckets[order]
        self.values = _reduce_by_group(
            self.of_mark, len(keys), occurrences.values, reducers
        )


@dataclass(frozen=True)
class Corpus:
    """Documents (`block`, `doc_id`, `text`), repartitioned by block once for all passes of a query."""

    rows: DataFrame
    byte_count: int
    partitions: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        block_bytes: int = BLOCK_BYTES,
    ) -> "Corpus":
        """Size the corpus and hash-partition it into blocks. Null texts become empty; other columns are dropped."""
        spark = docs.sparkSession
        rows = docs.select(
            F.col(key).cast("long").alias("doc_id"),
            F.coalesce(text, F.lit("")).alias("text"),
        )
        row_hash = F.xxhash64("doc_id", "text")
        row_size = F.octet_length("text").cast("long") + _ROW_BYTES
        sizes = rows.groupBy(row_hash).agg(
            F.sum(row_size).alias("bytes"), F.max(row_size).alias("one")
        )
        byte_count, max_dup_bytes = sizes.selectExpr(
            "coalesce(sum(bytes), 0)", "coalesce(max(bytes - one), 0)"
        ).first()
        if max_dup_bytes > block_bytes:
            # Duplicate rows differ only by position, which is nondeterministic until materialized.
            rows = materialize_iteration(
                rows.withColumn("place", F.monotonically_increasing_id()),
                "numbered-rows",
            )
            row_hash = F.xxhash64("place")
        block_count = max(
            math.ceil(byte_count / block_bytes), spark.sparkContext.defaultParallelism
        )
        partition_count = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            block_count // _BLOCKS_PER_TASK,
        )
        block_rows = rows.select(
            "doc_id",
            "text",
            F.pmod(row_hash, F.lit(block_count)).cast("int").alias("block"),
        )
        return cls(
            block_rows.repartition(partition_count, "block"),
            byte_count,
            partition_count,
        )

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the corpus with `messages` on the `block` column, and apply `func` to each block and its messages."""

        def process_block(rows: pa.Table, block_messages: pa.Table) -> pa.Table:
            return func(Block.of(rows), block_messages)

        messages_by_block = messages.withColumnRenamed("block", "to").repartition(
            self.partitions, "to"
        )
        return (
            self.rows.groupBy("block")
            .cogroup(messages_by_block.groupBy("to"))
            .applyInArrow(process_block, schema)
        )

    def tally(
        self,
        fingerprint_fn: Callable[[Block], tuple[FingerprintOccurrences, Context]],
        reducers: Sequence[Reducer],
        finalize_fn: Callable[[Block, Context, np.ndarray], pa.Table],
        schema: str,
        bytes_per_fingerprint: int,
        key_type: type = np.uint64,
    ) -> DataFrame:
        """Call `finalize_fn` on each block with its fingerprints' corpus-wide aggregates, one row per occurrence.

        `bytes_per_fingerprint` is an estimate used to size the buckets. A `key_type` narrower than 64 bits shrinks
        the shuffle, at the cost of a few hash collisions in which unrelated fingerprints share their aggregates.
        """
        bucket_count = max(
            1, math.ceil(self.byte_count / bytes_per_fingerprint / _BUCKET_ENTRIES)
        )

        def aggregate_block(rows: pa.Table) -> pa.Table:
            block = Block.of(rows)
            partials = _BlockAggregates(
                fingerprint_fn(block)[0], reducers, bucket_count
            )
            starts, lengths = runs_from_flags(flag_changes(partials.buckets))
            offsets = lengths_to_offsets(lengths)
            return pa.table(
                {
                    "bucket": partials.buckets[starts].astype(np.int32),
                    "block": np.full(len(starts), block.number, np.int32),
                    "keys": pack_binary(partials.keys.astype(key_type), offsets),
                    "values": pack_binary(partials.values, offsets),
                }
            )

        def merge_bucket(partials: pa.Table) -> pa.Table:
            release_memory()
            key_bytes, offsets = unpack_binary(partials["keys"])
            values = (
                unpack_binary(partials["values"])[0]
                .view(np.int64)
                .reshape(-1, len(reducers))
            )
            unique_keys, groups = np.unique(
                key_bytes.view(key_type), return_inverse=True
            )
            # Most fingerprints occur in only one block, so the deltas are mostly zero and compress well.
            deltas = _reduce_by_group(groups, len(unique_keys), values.T, reducers)[
                groups
            ]
            deltas -= values
            packed_deltas = pack_binary(deltas, offsets // np.dtype(key_type).itemsize)
            return partials.select(["bucket", "block"]).append_column(
                "differences", packed_deltas
            )

        def finalize_block(block: Block, responses: pa.Table) -> pa.Table:
            occurrences, context = fingerprint_fn(block)
            partials = _BlockAggregates(occurrences, reducers, bucket_count)
            deltas = unpack_binary(responses.sort_by("bucket")["differences"])[0].view(
                np.int64
            )
            return finalize_fn(
                block,
                context,
                (partials.values + deltas.reshape(-1, len(reducers)))[partials.of_mark],
            )

        partials_df = self.rows.groupBy("block").applyInArrow(
            aggregate_block, "bucket int, block int, keys binary, values binary"
        )
        buckets = partials_df.repartitionById(bucket_count, "bucket").groupBy("bucket")
        return self.receive(
            buckets.applyInArrow(
                merge_bucket, "bucket int, block int, differences binary"
            ),
            finalize_block,
            schema,
        )
