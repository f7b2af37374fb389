"""Prefix trie over conversation turns, used to measure the savings from training on each shared prefix only once.

Each turn is encoded as a 20-byte step; text is shuffled only to break ties between equal turn numbers. To avoid
holding a whole conversation in memory, its steps are split into fixed-depth bands. Each band becomes a `ShardedTrie`
path that starts with a prefix hash, an extra step representing all preceding turns. A prefix-hash node therefore
duplicates the last node of the previous band, and its subtree totals are rolled up into that band.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancyflow.llm.columns import WORD_PATTERN, null_to_empty
from vacancyflow.llm.sharded_trie import ShardedTrie
from vacancyflow.operators.skew import Lookup, join_lookup
from vacancyflow.storage import materialize_iteration

SHARD_TURNS = 250_000
BAND_TURNS = 1024

_BAND_KEYS = ["conv_id", "band"]
_STEM_LEVEL = 1


def _encode_step(hex_digest: Column, tokens: Column) -> Column:
    return F.unhex(F.concat(hex_digest, F.lpad(F.hex(tokens), 8, "0")))


def build_turn_steps(
    turns_df: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return (`conv_id`, `depth`, `step`) per turn. Depth is 1-based; equal steps mean identical role and text.

    Turns are ordered by turn number (nulls first), then by role and text; duplicate rows count as separate turns.
    A null role or text is treated as empty, and long values are hashed without truncation. Rows with a null
    conversation id and any extra columns are ignored. Empty input produces empty output.
    """
    normalized_df = turns_df.select(
        F.col(key).cast("long").alias("conv_id"),
        F.col(turn).alias("turn"),
        null_to_empty(role).alias("role"),
        null_to_empty(text).alias("text"),
    ).where(F.isnotnull("conv_id"))
    with_tie_counts_df = join_lookup(
        normalized_df,
        normalized_df.groupBy("conv_id", "turn").count().where("count > 1"),
        ["conv_id", "turn"],
        "left",
    )
    digest = F.substring(
        F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256), 1, 32
    )
    steps_df = with_tie_counts_df.select(
        "conv_id",
        "turn",
        F.when(F.isnotnull("count"), F.struct("role", "text")).alias("tie"),
        F.monotonically_increasing_id().alias("row"),
        _encode_step(digest, F.regexp_count("text", F.lit(WORD_PATTERN))).alias("step"),
    )
    # Range partitioning spreads even a single conversation across tasks. Row ids are materialized before use.
    sort_cols = ["conv_id", "turn", "tie", "row"]
    sorted_df = (
        materialize_iteration(steps_df, "steps")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    position_cols = F.spark_partition_id().alias(
        "part"
    ), F.monotonically_increasing_id().alias("place")
    indexed_df = materialize_iteration(
        sorted_df.select("conv_id", "step", *position_cols), "steps"
    )
    partition_stats_df = indexed_df.groupBy("conv_id", "part").agg(
        F.max("place").alias("last"), F.count("*").alias("turns")
    )
    offset = F.sum("turns").over(Window.partitionBy("conv_id").orderBy("part")) - F.col(
        "last"
    )
    with_offsets_df = indexed_df.join(
        partition_stats_df.select("conv_id", "part", offset.alias("shift")),
        ["conv_id", "part"],
    )
    return with_offsets_df.select(
        "conv_id", (F.col("place") + F.col("shift")).alias("depth"), "step"
    )


def _split_into_bands(steps_df: DataFrame, band_turns: int) -> DataFrame:
    """Group steps into (`conv_id`, `band`, `path`) rows. A full band is always followed by another, possibly empty."""
    banded_df = steps_df.selectExpr(
        "conv_id", f"(greatest(depth, 1) - 1) DIV {band_turns} AS band", "depth", "step"
    )
    placeholders_df = steps_df.where(F.col("depth") % band_turns == 0).selectExpr(
        "conv_id", f"depth DIV {band_turns} AS band"
    )
    sorted_steps = F.sort_array(F.collect_list(F.struct("depth", "step")))
    path = F.unhex(
        F.array_join(F.transform(sorted_steps, lambda turn: F.hex(turn["step"])), "")
    )
    return (
        banded_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy(_BAND_KEYS)
        .agg(path.alias("path"))
    )


def _prepend_prefix_hashes(bands_df: DataFrame, multi_band_lookup: Lookup) -> DataFrame:
    """Prepend a zero-token step to each path, holding a 128-bit hash of all preceding band numbers and paths."""
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hash_cols = {
        f"half{seed}": F.xxhash64(F.lit(seed), "band", "path") for seed in (1, 2)
    }
    hashes_df = (
        multi_band_lookup.attach_to(bands_df, ["conv_id"])
        .withColumns(hash_cols)
        .drop("path")
    )
    prefix_hash = F.concat(
        *(
            F.lpad(F.hex(F.bit_xor(col_name).over(preceding_window)), 16, "0")
            for col_name in hash_cols
        )
    )
    with_prefix_df = join_lookup(
        bands_df,
        hashes_df.select(*_BAND_KEYS, prefix_hash.alias("stem")),
        _BAND_KEYS,
        "left",
    )
    path = F.concat(_encode_step(F.coalesce("stem", F.lit("0" * 32)), F.lit(0)), "path")
    return with_prefix_df.select(*_BAND_KEYS, path.alias("path"))


def _aggregate_descendant_totals(
    later_paths_df: DataFrame, shard_turns: int
) -> DataFrame:
    """Roll up `n_leaves` and `saved_tokens` from later bands into each band of a multi-band conversation.

    All members of a prefix-hash node share its ancestors, so only the member with the lowest id propagates its
    totals. One leaf is subtracted to account for the end of the previous band.
    """
    descendant_trie = ShardedTrie(
        later_paths_df.selectExpr("*", "0L AS n_leaves", "0L AS saved_tokens"),
        shard_turns,
    )
    prefix_nodes_df = later_paths_df.select(_BAND_KEYS).join(
        descendant_trie.nodes().where(F.col("level") == _STEM_LEVEL), _BAND_KEYS, "left"
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("band"))
    return prefix_nodes_df.select(
        "conv_id",
        (F.col("band") - 1).alias("band"),
        F.sum(F.col("n_leaves") - 1).over(bottom_up_window).alias("n_leaves"),
        F.sum("saved_tokens").over(bottom_up_window).alias("saved_tokens"),
    )


class PrefixTrie:
    """Conversation trie built once from `build_turn_steps` output and materialized in the shared folder.

    Each node is a distinct prefix of turns, and its members are the conversations with that prefix. A node is keyed
    by its lowest member id and its depth, which can be used to look up its text. An input row with depth 0 and a null
    step declares a conversation that may have no turns, in which case it belongs only to the root. Empty input has
    no root. `shard_turns` and `band_turns` bound per-task memory use and do not affect the result.
    """

    def __init__(
        self,
        steps_df: DataFrame,
        shard_turns: int = SHARD_TURNS,
        band_turns: int = BAND_TURNS,
    ):
        bands_df = materialize_iteration(
            _split_into_bands(steps_df, band_turns), "trie-bands"
        )
        multi_band_lookup = Lookup.stored(bands_df.where("band = 1").select("conv_id"))
        paths_df = _prepend_prefix_hashes(bands_df, multi_band_lookup)
        if multi_band_lookup.row_count:
            paths_df = join_lookup(
                paths_df,
                _aggregate_descendant_totals(paths_df.where("band > 0"), shard_turns),
                _BAND_KEYS,
                "left",
            ).fillna(0)
        else:
            paths_df = paths_df.selectExpr("*", "0L AS n_leaves", "0L AS saved_tokens")
        self._trie = ShardedTrie(paths_df, shard_turns)
        self._depth = (F.col("band") * band_turns + F.col("level") - _STEM_LEVEL).alias(
            "depth"
        )
        self._ends_band = F.col("level") == band_turns + _STEM_LEVEL

    def nodes(self) -> DataFrame:
        """Return each node's `conv_id`, `depth`, `parent_conv_id`, four counts, and the `tokens` of its last turn.

        `n_convs` counts its members and `n_children` its children. `n_leaves` and `saved_tokens` count the leaves
        and the tokens saved by prefix deduplication in its subtree, including the node itself.
        """
        nodes_df = self._trie.nodes().select("*", self._depth)
        is_duplicate = (F.col("level") == _STEM_LEVEL) & (F.col("band") > 0)
        duplicates_df = nodes_df.where(is_duplicate).select(
            "conv_id", "depth", F.col("n_children").alias("later_children")
        )
        return join_lookup(
            nodes_df.where(~is_duplicate), duplicates_df, ["conv_id", "depth"], "left"
        ).select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
            "n_convs",
            F.coalesce("later_children", "n_children").alias("n_children"),
            "n_leaves",
            "saved_tokens",
            "tokens",
        )

    def endings(self) -> DataFrame:
        """Return (`conv_id`, `depth`, `part`, `members`), listing the identical conversations ending at each node.

        `part` is null if one row holds all members; otherwise they span parts. Ids ascend within and across parts.
        """
        return (
            self._trie.endings()
            .where(~self._ends_band)
            .select("conv_id", self._depth, "part", "members")
        )

    def forks(self) -> DataFrame:
        """Return where each `conv_id` diverges from all lower-id conversations, so each prefix is trained on once.

        The first `shared_turns` of its `n_turns` match `forks_from`, the lowest id with that prefix (null if no
        turns are shared). `own_tokens` counts the tokens in the remaining turns. A duplicate or prefix of an earlier
        conversation has no unique turns. This is lossless: following `forks_from` reconstructs every conversation.
        """
        endings_df = self.endings().selectExpr(
            "explode(members) AS conv_id", "depth AS n_turns", "conv_id AS least"
        )
        # Nodes keyed by a conversation's id form its suffix, starting at the first turn not shared with a lower id.
        suffix_stats_df = (
            self.nodes()
            .where("depth > 0")
            .groupBy("conv_id")
            .agg(
                (F.min("depth") - 1).alias("shared_turns"),
                F.min_by("parent_conv_id", "depth").alias("parent"),
                F.sum("tokens").alias("own_tokens"),
            )
        )
        shared_turns = F.coalesce("shared_turns", "n_turns")
        return endings_df.join(suffix_stats_df, "conv_id", "left").select(
            "conv_id",
            "n_turns",
            shared_turns.alias("shared_turns"),
            F.when(shared_turns > 0, F.coalesce("parent", "least")).alias("forks_from"),
            F.coalesce("own_tokens", F.lit(0)).alias("own_tokens"),
        )


def compute_ending_digests(endings_df: DataFrame) -> DataFrame:
    """Compute `ends_sha256`, the digest of the comma-separated member ids, for each node in `PrefixTrie.endings`.

    SHA-256 cannot be parallelized, so multipart lists are hashed incrementally without loading all parts into memory.
    """

    def hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for (conv_id, depth), node_rows in groupby(
            rows, lambda row: (row[0].as_py(), row[1].as_py())
        ):
            hasher = hashlib.sha256()
            for part_index, (*_, member_ids) in enumerate(node_rows):
                hasher.update(b"," if part_index else b"")
                hasher.update(member_ids.as_buffer())
            yield pa.record_batch(
                {
                    "conv_id": [conv_id],
                    "depth": [depth],
                    "ends_sha256": [hasher.hexdigest()],
                }
            )

    node_keys = ["conv_id", "depth"]
    member_ids_df = endings_df.select(
        *node_keys,
        "part",
        F.array_join(F.col("members").cast("array<string>"), ",").alias("ids"),
    )
    single_part_digests_df = member_ids_df.where(F.isnull("part")).select(
        *node_keys, F.sha2("ids", 256).alias("ends_sha256")
    )
    multipart_df = (
        member_ids_df.where(F.isnotnull("part"))
        .repartition(*node_keys)
        .sortWithinPartitions(*node_keys, "part")
    )
    return single_part_digests_df.unionByName(
        multipart_df.mapInArrow(
            hash_parts, "conv_id long, depth long, ends_sha256 string"
        )
    )
