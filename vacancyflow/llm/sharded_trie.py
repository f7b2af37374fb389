"""A distributed trie over any number of bounded-length paths, with aggregates for every subtree.

1. Paths are globally sorted and split into shards of bounded size. A shard boundary may fall anywhere, even between
   duplicates of one path, so no prefix becomes a hot key.
2. Each shard is encoded as balanced parentheses. `find_close` delimits every subtree, and ranks and prefix sums
   then give its leaves, members and token savings in constant time.
3. Only the nodes on a shard's first and last path (its spines) can also appear in other shards. Those are merged.
"""

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancyflow.llm.arrays import (
    iter_batch_ranges,
    lengths_to_offsets,
    concat_ranges,
    unpack_binary,
)
from vacancyflow.llm.parentheses import BalancedParentheses
from vacancyflow.operators.skew import Lookup, join_lookup
from vacancyflow.storage import materialize_iteration

# Each path step is a 128-bit digest and a token count.
_STEP_DTYPE = np.dtype([("high", ">u8"), ("low", ">u8"), ("tokens", ">u4")])
_SHARD_NODES_SCHEMA = (
    "shard long, band long, level long, conv_id long, parent_conv_id long, tokens long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, members array<long>, prefix binary, parent_prefix binary"
)
_TOTALS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def _common_prefix_lengths(steps: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length, in steps, of each path's longest common prefix (LCP) with the previous path."""
    lengths = np.diff(offsets)
    lcp = np.minimum(lengths, np.append(0, lengths[:-1]))
    path_idx = np.arange(len(lengths)).repeat(lcp)
    step_idx = concat_ranges(offsets[:-1], lcp)
    is_mismatch = steps[step_idx] != steps[step_idx - lengths[path_idx - 1]]
    np.minimum.at(
        lcp, path_idx[is_mismatch], (step_idx - offsets[path_idx])[is_mismatch]
    )
    return lcp


def _prefix_digests(steps: np.ndarray) -> list[bytes]:
    """Hash every prefix of a path, including the root, to identify its nodes consistently across shards."""
    hasher = hashlib.blake2b(digest_size=16)
    digests = [hasher.digest()]
    for step in steps:
        hasher.update(step.tobytes())
        digests.append(hasher.digest())
    return digests


def _build_shard_nodes(rows: pa.Table, shard: int) -> pa.RecordBatch:
    """Build one shard's trie and return its nodes in preorder. `rows` must be sorted by path and id."""
    data, offsets = unpack_binary(rows["path"])
    steps = data.view(_STEP_DTYPE)
    offsets = offsets // _STEP_DTYPE.itemsize
    ids = rows["conv_id"].to_numpy()
    lengths = np.diff(offsets)
    lcp = _common_prefix_lengths(steps, offsets)

    # Below the root, a path opens the nodes not shared with the previous path and closes those not shared with the next.
    n_opened = lengths - lcp
    n_closed = lengths - np.append(lcp[1:], 0)
    inner_bits = np.tile([True, False], len(ids)).repeat(
        np.column_stack([n_opened, n_closed]).ravel()
    )
    tree = BalancedParentheses(np.concatenate([[True], inner_bits, [False]]))
    nodes = np.arange(len(tree.opens))
    closes = tree.find_close(tree.opens)
    levels = tree.excess(tree.opens) - 1
    subtree_ends = tree.rank(closes)

    # A path ends at the most recently opened node, so a subtree's members form a contiguous range of rows.
    member_offsets = lengths_to_offsets(
        np.bincount(n_opened.cumsum(), minlength=len(nodes))
    )
    n_convs = member_offsets[subtree_ends] - member_offsets[nodes]
    # Reverse the order of the ranges so that reduceat does not also scan the gaps between them.
    bounds = np.column_stack([member_offsets[nodes], member_offsets[subtree_ends]])[
        ::-1
    ].ravel()
    min_ids = np.minimum.reduceat(np.append(ids, 0), bounds)[-2::-2]
    tokens = np.append(
        0, steps["tokens"][concat_ranges(offsets[:-1] + lcp, n_opened)]
    ).astype(np.int64)
    cumulative_savings = lengths_to_offsets((n_convs - 1) * tokens)

    def sum_by_subtree(column: str) -> np.ndarray:
        prefix_sums = lengths_to_offsets(rows[column].to_numpy())[member_offsets]
        return prefix_sums[subtree_ends] - prefix_sums[nodes]

    node_by_close = np.empty(2 * len(nodes), np.int64)
    node_by_close[closes] = nodes
    parents = node_by_close[tree.parent_close(tree.opens[1:])]
    parent_rows = pa.array(np.append(0, parents), mask=nodes == 0)

    on_first_path = nodes <= lengths[0]
    on_last_path = subtree_ends == len(nodes)
    digests = pa.array(
        _prefix_digests(steps[: lengths[0]]) + _prefix_digests(steps[offsets[-2] :]),
        pa.binary(),
    )
    prefixes = digests.take(
        pa.array(
            np.where(on_first_path, levels, lengths[0] + 1 + levels),
            mask=~(on_first_path | on_last_path),
        )
    )
    return pa.record_batch(
        {
            "shard": np.full(len(nodes), shard),
            "band": np.append(0, rows["band"].to_numpy().repeat(n_opened)),
            "level": levels,
            "conv_id": min_ids,
            "parent_conv_id": pa.array(min_ids).take(parent_rows),
            "tokens": tokens,
            "n_convs": n_convs,
            "n_children": np.bincount(parents, minlength=len(nodes)),
            "n_leaves": tree.leaf_rank(closes)
            - tree.leaf_rank(tree.opens)
            + sum_by_subtree("n_leaves"),
            "saved_tokens": cumulative_savings[subtree_ends]
            - cumulative_savings[nodes]
            + sum_by_subtree("saved_tokens"),
            "members": pa.ListArray.from_arrays(member_offsets.astype(np.int32), ids),
            "prefix": prefixes,
            "parent_prefix": prefixes.take(parent_rows),
        }
    )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_steps: int
) -> Iterator[pa.Table]:
    """Group consecutive rows into shards of at most `shard_steps` steps. A longer path gets its own shard."""
    buffered, path_lengths = [], np.empty(0, np.int64)
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        path_lengths = np.append(
            path_lengths,
            np.diff(unpack_binary(batch["path"])[1]) // _STEP_DTYPE.itemsize,
        )
        *full_ranges, (tail_start, _) = iter_batch_ranges(
            lengths_to_offsets(path_lengths), shard_steps
        )
        yield from (rows.slice(start, end - start) for start, end in full_ranges)
        buffered = rows.slice(tail_start).to_batches()
        path_lengths = path_lengths[tail_start:]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _merge_shard_nodes(spines: DataFrame) -> DataFrame:
    """Merge spine nodes into one row per `prefix`, summing the partial totals from all shards.

    Within a shard, the nodes shared with an earlier shard form a chain from the root, as do those shared with a
    later one. Double counting and undercounting are therefore corrected along these chains.
    """
    shard_ranges = spines.groupBy("prefix").agg(
        F.min("shard").alias("first_shard"), F.max("shard").alias("last_shard")
    )
    in_prev_shard = F.col("shard") > F.col("first_shard")
    in_next_shard = F.col("shard") < F.col("last_shard")
    bottom_up = Window.partitionBy("shard").orderBy(F.desc("level"))
    corrections = {
        # A node's token cost is counted only in its first shard; in later shards those tokens are savings.
        "saved_tokens": F.when(
            in_prev_shard, F.sum(F.when(in_prev_shard, F.col("tokens"))).over(bottom_up)
        ),
        # Count a child only in its first shard, and a leaf only in its last, provided it is still a leaf there.
        "n_children": F.when(
            in_prev_shard & (F.count_if(in_prev_shard).over(bottom_up) > 1), -1
        ),
        "n_leaves": F.when(
            in_next_shard
            & F.bool_or(in_next_shard & (F.col("n_children") == 0)).over(bottom_up),
            -1,
        ),
    }
    corrected = join_lookup(spines, shard_ranges, ["prefix"]).withColumns(
        {
            name: F.col(name) + F.zeroifnull(correction)
            for name, correction in corrections.items()
        }
    )
    by_node = corrected.groupBy("prefix", "parent_prefix", "band", "level", "tokens")
    return by_node.agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _TOTALS)
    )


class ShardedTrie:
    """A trie over rows of (`conv_id`, `band`, `path`, `n_leaves`, `saved_tokens`), built once and materialized.

    A path is one or more concatenated steps. Paths with the same first step must have the same `band`, which is
    passed through. `n_leaves` and `saved_tokens` are added to the totals of every node on the path. The root is
    excluded from the output.
    """

    def __init__(self, paths: DataFrame, shard_steps: int):
        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(
                _build_shard_nodes,
                _split_into_shards(batches, shard_steps),
                count(TaskContext.get().partitionId() << 32),
            )

        sorted_paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions(
            "path", "conv_id"
        )
        self._parts = materialize_iteration(
            sorted_paths.mapInArrow(encode_partition, _SHARD_NODES_SCHEMA).where(
                "level > 0"
            ),
            "trie-shards",
        )
        self._spines = Lookup.of(
            _merge_shard_nodes(self._parts.where(F.isnotnull("prefix")).drop("members"))
        )

    def _with_spine_ids(
        self, rows: DataFrame, prefix_col: str, id_col: str
    ) -> DataFrame:
        """Where `prefix_col` matches a spine node, set `id_col` to its minimum member id across all shards."""
        id_lookup = self._spines.narrowed("prefix", "conv_id").renamed(
            prefix_col, "least_id"
        )
        return id_lookup.attach_to(rows, [prefix_col], "left").withColumn(
            id_col, F.coalesce("least_id", id_col)
        )

    def nodes(self) -> DataFrame:
        """Return each node's `band`, `level`, `conv_id` (minimum member id), `parent_conv_id`, `tokens` and totals."""
        local_nodes = self._parts.where(F.isnull("prefix")).drop("members")
        nodes = local_nodes.unionByName(self._spines.table, allowMissingColumns=True)
        with_parent_ids = self._with_spine_ids(nodes, "parent_prefix", "parent_conv_id")
        return with_parent_ids.select(
            "band", "level", "conv_id", "parent_conv_id", "tokens", *_TOTALS
        )

    def endings(self) -> DataFrame:
        """Return the `members` whose paths end at each node. For spine nodes, they are split by shard (`part`)."""
        terminal_nodes = self._with_spine_ids(
            self._parts.where(F.size("members") > 0), "prefix", "conv_id"
        )
        part = F.when(F.isnotnull("prefix"), F.col("shard")).alias("part")
        return terminal_nodes.select("band", "level", "conv_id", part, "members")
