"""Bin packing of document pieces into training sequences with the sum-of-squares algorithm (Csirik et al., 2006)."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyflow.llm.tokens import SEQUENCE_TOKENS
from vacancyflow.storage import materialize_iteration

PIECES_PER_SHARD = 50_000


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack items in order and return their bin ids and offsets. A bin's id is the index of its first item.

    Let N(g) be the number of open bins with a gap (remaining capacity) of g. Each item minimises the sum of squared
    N(g), with ties broken by smallest gap. Since the input is finite, a bin is opened only if no open bin has room.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    open_bins: dict[int, list[int]] = defaultdict(list)
    bin_ids, offsets = [], []
    for item_index, length in enumerate(lengths):
        gaps = gap_counts[length:].nonzero()[0] + length
        if len(gaps):
            # The sum loses 2 N(g) - 1 at the old gap and, unless the bin is then full, gains 2 N + 1 at the new one.
            cost_deltas = (
                1
                - 2 * gap_counts[gaps]
                + (2 * gap_counts[gaps - length] + 1) * (gaps > length)
            )
            gap = int(gaps[cost_deltas.argmin()])
            bin_id = open_bins[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap, bin_id = capacity, item_index
        bin_ids.append(bin_id)
        offsets.append(capacity - gap)
        if gap > length:
            gap_counts[gap - length] += 1
            open_bins[gap - length].append(bin_id)
    return bin_ids, offsets


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `pieces_df` (`doc_id`, `piece`, `length`, ...).

    A full-length piece gets its own sequence. The rest are hash-partitioned into shards of about `shard_pieces`
    rows and packed longest first using only their lengths. Each shard wastes about one sequence.

    Every row is packed, including duplicates and null ids, with ties broken by id. A length that is null or
    outside 1 to `capacity` raises an error. Existing `sequence_id` and `offset` columns are overwritten and other
    columns are preserved. Empty input produces empty output.
    """
    is_valid_length = F.col("length").between(1, capacity)
    length = F.when(is_valid_length, F.col("length")).otherwise(
        F.raise_error(f"a piece must hold 1 to {capacity} tokens")
    )
    # The generated ids depend on partitioning, so they must be materialized before use.
    with_ids_df = pieces_df.drop("offset").withColumns(
        {"length": length, "sequence_id": F.monotonically_increasing_id()}
    )
    materialized_df = materialize_iteration(with_ids_df, "pieces")
    short_df = materialized_df.where(F.col("length") < capacity)
    shard_count = max(1, math.ceil(short_df.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bin_ids, offsets = pack_sum_of_squares(shard["length"].to_pylist(), capacity)
        row_ids = shard["sequence_id"].to_numpy()
        return pa.table(
            {
                "sequence_id": row_ids,
                "offset": pa.array(offsets, pa.int64()),
                "opener": row_ids[bin_ids],
            }
        )

    shard_id = F.pmod(F.xxhash64("sequence_id"), F.lit(shard_count)).alias("shard")
    sharded_df = short_df.select(
        "sequence_id", "doc_id", "piece", "length", shard_id
    ).repartition(shard_count, "shard")
    assignments_df = sharded_df.groupBy("shard").applyInArrow(
        pack_shard, "sequence_id long, offset long, opener long"
    )
    passthrough_columns = [
        materialized_df[f"`{name}`"]
        for name in materialized_df.columns
        if name != "sequence_id"
    ]
    packed_df = short_df.join(assignments_df, "sequence_id").select(
        *passthrough_columns, assignments_df["opener"].alias("sequence_id"), "offset"
    )
    return packed_df.unionByName(
        materialized_df.where(F.col("length") == capacity).withColumn(
            "offset", F.lit(0).cast("long")
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed `PIECES_SCHEMA` rows into one row per sequence: `length`, `ids` and `documents` with offsets."""
    parts_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "parts"
        ),
    )
    return parts_df.selectExpr(
        "sequence_id",
        "length",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "transform(parts, part -> struct(part.doc_id AS doc_id, part.offset AS offset)) AS documents",
    )
