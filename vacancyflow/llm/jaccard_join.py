"""Exact Jaccard similarity self-join on word shingles, with near-duplicate clustering.

1. Compute each shingle's document frequency and apply a prefix filter: two similar sets must share one of their
   rarest shingles, which prunes most documents. Identical sets are deduplicated into a single node.
2. Map each rare shingle to a cell, a blocking key given by the first document that contains it. Each node is assigned
   to the cells of its rare shingles, usually one or two, so every similar pair shares at least one cell.
3. Split cells into tiles of bounded size. Each tile builds an inverted index and searches it with DivideSkip,
   skipping sets that fail the size filter or the parity bitmap filter.

For clustering, a large cell is first compared against a few representative nodes (hubs). Nodes connected by this pass
need no pairwise comparison, so a cluster of near duplicates takes linear time. The same holds for dissimilar pages
with a common template, since their overlap is too small to match even the cell's smallest set. The remaining nodes
are prefiltered against the whole cell using 128-byte parity bitmaps, and full sets are shuffled only for candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from vacancyflow.llm.arrays import (
    flag_changes,
    factorize,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from vacancyflow.llm.blocks import (
    BLOCK_BYTES,
    MIN,
    SUM,
    Block,
    Corpus,
    FingerprintOccurrences,
)
from vacancyflow.llm.divide_skip import InvertedIndex
from vacancyflow.llm.words import Words, lower_ascii
from vacancyflow.operators.graphs import connected_components
from vacancyflow.operators.skew import Lookup, join_lookup
from vacancyflow.storage import materialize_iteration

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SETS_PER_TILE = 128

_PROFILES_SCHEMA = (
    "address long, doc_id long, n_shingles long, set_high long, set_low long, unshared double, largest_partner long, "
    "n_shared long, parities binary, shingles binary, cells array<struct<cell: long, indexed: boolean>>"
)
_SET_KEY_COLUMNS = ["set_high", "set_low"]
_BYTES_PER_WORD = 6
_PROBING_PER_INDEXED = 4
_PARITY_WORDS = 16
# Prefilter tiles carry no shingles, so they can hold this many times as many sets.
_SCREENED_PER_SEARCHED = 32
_MEASURES = ["n_shingles", "n_shared", "parities"]


def _ceil_fraction(sizes: np.ndarray | int, fraction: Fraction) -> np.ndarray | int:
    return -(-sizes * fraction.numerator // fraction.denominator)


def _parities(keys: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Build a parity bitmap for each non-empty set, where every key toggles the bit selected by its value.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    offsets = lengths_to_offsets((counts > 0) * _PARITY_WORDS)
    bitmaps = np.zeros(offsets[-1], np.int64)
    bits = (keys % np.uint64(64 * _PARITY_WORDS)).astype(np.int64)
    np.bitwise_xor.at(
        bitmaps, offsets[:-1].repeat(counts) + (bits >> 6), 1 << (bits & 63)
    )
    return pack_binary(bitmaps, offsets)


class _Shingles(NamedTuple):
    """The distinct shingles of each document in a block, concatenated in document order."""

    keys: np.ndarray
    checks: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class _Profiler:
    """Computes the shingle set and cell assignments for each document in a block."""

    width: int
    threshold: Fraction

    def mark(self, block: Block) -> tuple[FingerprintOccurrences, _Shingles]:
        words = Words.of(lower_ascii(block.data), block.offsets)
        counts = np.maximum(words.counts - self.width + 1, words.counts > 0)
        lengths = np.minimum(words.counts, self.width).repeat(counts)
        keys, checks = words.sequence_hashes(
            concat_ranges(words.offsets[:-1], counts), lengths
        )
        rows = np.arange(len(counts)).repeat(counts)
        first_indices = factorize((rows << 32) + factorize(keys)[0])[1]
        keys = keys[first_indices]
        checks = checks[first_indices]
        rows = rows[first_indices]
        occurrences = FingerprintOccurrences(
            keys, checks, [np.ones(len(keys), np.int64), block.addresses(rows)]
        )
        return occurrences, _Shingles(
            keys, checks, np.bincount(rows, minlength=len(counts))
        )

    def _cells(
        self, rows: np.ndarray, keys: np.ndarray, totals: np.ndarray, sizes: np.ndarray
    ) -> pa.Array:
        """Return the cells of each document's rarest shingles, given the shingles it shares with other documents.

        In a similar pair, the smaller set has a common shingle within a shorter prefix than the larger set,
        so it only needs to be `indexed` in the cells of that prefix.
        """
        order = np.lexsort((keys, totals[:, 0], rows))
        n_shared = np.bincount(rows, minlength=len(sizes))
        suffix_lengths = n_shared[rows] - concat_ranges(
            np.zeros_like(n_shared), n_shared
        )
        probing = suffix_lengths >= _ceil_fraction(sizes, self.threshold)[rows]
        indexed = (
            suffix_lengths
            >= _ceil_fraction(sizes, 2 * self.threshold / (1 + self.threshold))[rows]
        )
        rows = rows[probing]
        cells = totals[order, 1][probing]
        indexed = indexed[probing]
        order = np.lexsort((~indexed, cells, rows))
        order = order[flag_changes(rows[order]) | flag_changes(cells[order])]
        entries = pa.StructArray.from_arrays(
            [cells[order], indexed[order]], ["cell", "indexed"]
        )
        offsets = np.searchsorted(rows[order], np.arange(len(sizes) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)

    def describe(
        self, block: Block, shingles: _Shingles, totals: np.ndarray
    ) -> pa.Table:
        sizes = shingles.sizes
        rows = np.arange(len(sizes)).repeat(sizes)
        addresses = block.addresses(np.arange(len(sizes)))
        # Key empty sets by row address so they are never treated as duplicates.
        set_keys = np.zeros((2, len(sizes)), np.int64)
        set_keys[0, sizes == 0] = addresses[sizes == 0]
        np.add.at(set_keys[0], rows, shingles.keys.view(np.int64))
        np.add.at(set_keys[1], rows, shingles.checks.view(np.int64))

        is_shared = totals[:, 0] > 1
        n_shared = np.bincount(rows[is_shared], minlength=len(sizes))
        is_candidate = np.zeros(len(sizes), bool)
        is_candidate[np.unique(set_keys, axis=1, return_index=True)[1]] = True
        is_candidate &= n_shared >= _ceil_fraction(sizes, self.threshold)
        shingle_mask = is_shared & is_candidate[rows]
        # The overlap is at most `n_shared` and must be at least this fraction of the two set sizes combined.
        min_overlap_ratio = self.threshold / (1 + self.threshold)
        return pa.table(
            {
                "address": addresses,
                "doc_id": block.ids,
                "n_shingles": sizes,
                "set_high": set_keys[0],
                "set_low": set_keys[1],
                "unshared": 1 - n_shared / np.maximum(sizes, 1),
                "largest_partner": n_shared
                * min_overlap_ratio.denominator
                // min_overlap_ratio.numerator
                - sizes,
                "n_shared": n_shared,
                "parities": _parities(
                    shingles.keys[shingle_mask], n_shared * is_candidate
                ),
                "shingles": pack_binary(
                    shingles.keys[shingle_mask],
                    lengths_to_offsets(n_shared * is_candidate),
                ),
                "cells": self._cells(
                    rows[shingle_mask],
                    shingles.keys[shingle_mask],
                    totals[shingle_mask],
                    sizes,
                ),
            }
        )


class _Tile:
    """An in-memory similarity join that probes every set against the indexed sets, which are sorted first."""

    def __init__(self, table: pa.Table, threshold: Fraction):
        self._rows = table = table.sort_by(
            [("indexed", "descending"), ("hub", "ascending"), ("node", "ascending")]
        )
        self.nodes = table["node"].to_numpy()
        self.sizes = table["n_shingles"].to_numpy()
        self.labels = np.arange(len(table))
        self._shared = table["n_shared"].to_numpy()
        self._parities = (
            unpack_binary(table["parities"])[0].view(np.uint64).reshape(len(table), -1)
        )
        self._indexed = int(table["indexed"].to_numpy().sum())
        self._part = threshold / (1 + threshold)

    def _candidates(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the overlap each indexed set needs to match `row`, and a mask of earlier sets that could reach it."""
        min_overlap = _ceil_fraction(
            self.sizes[: self._indexed] + self.sizes[row], self._part
        )
        index_shared = self._shared[: self._indexed]
        probe_shared = self._shared[row]
        hamming = np.bitwise_count(
            self._parities[: self._indexed] ^ self._parities[row]
        ).sum(axis=1, dtype=np.int64)
        is_candidate = (min_overlap <= np.minimum(index_shared, probe_shared)) & (
            2 * min_overlap <= index_shared + probe_shared - hamming
        )
        is_candidate[row:] = False
        return min_overlap, is_candidate

    def hopeful_nodes(self) -> np.ndarray:
        """Return the nodes in any pair that passes the size and parity filters. Does not require shingles."""
        has_candidate = np.zeros(len(self.nodes), bool)
        for row in range(len(self.nodes)):
            is_candidate = self._candidates(row)[1]
            has_candidate[: self._indexed] |= is_candidate
            has_candidate[row] |= is_candidate.any()
        return self.nodes[has_candidate]

    def links(self) -> Iterator[tuple[int, int, float]]:
        """Yield matching row pairs with their similarity, skipping pairs that already share a component label."""
        if not self._indexed:
            return
        data, offsets = unpack_binary(self._rows["shingles"])
        sets = np.split(data.view(np.uint64), offsets[1:-1] // 8)
        index = InvertedIndex(sets[: self._indexed])
        labels = self.labels[: self._indexed]
        for row, (size, query) in enumerate(zip(self.sizes.tolist(), sets)):
            min_overlap, is_candidate = self._candidates(row)

            def find_next_candidate(
                start: int, row: int = row, is_candidate: np.ndarray = is_candidate
            ) -> int | None:
                remaining = (
                    is_candidate[start:] & (labels[start:] != self.labels[row])
                ).nonzero()[0]
                return start + int(remaining[0]) if len(remaining) else None

            if is_candidate.any():
                for other, overlap in index.search(
                    query, int(min_overlap[is_candidate].min()), find_next_candidate
                ):
                    if overlap >= min_overlap[other]:
                        yield row, other, overlap / (
                            size + int(self.sizes[other]) - overlap
                        )

    def connect(self) -> None:
        """Label each row with the smallest row index in its connected component."""
        for row, other, _ in self.links():
            low, high = sorted((self.labels[row], self.labels[other]))
            self.labels[self.labels == high] = low


class JaccardJoin:
    """A Jaccard similarity self-join over a corpus. Shingle profiles are computed once and reused.

    Each text is lowercased (ASCII only) and split on ASCII whitespace. Its shingle set contains its distinct sequences
    of `width` words, or the whole text if it is shorter. Two documents match if the Jaccard similarity of their sets
    is at least `threshold`. A text that is null or has no words has an empty set and never matches. Very long texts
    are processed in full by a single task.

    Rows are identified by position, so IDs may be null or duplicated, and repeated rows count as exact duplicates.
    Other columns are ignored, and empty input produces empty output. Shingles are compared as 64-bit hashes and whole
    sets as 128-bit hashes. `block_bytes` and `tile_sets` control task size and do not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        width: int = SHINGLE_WORDS,
        key: str = "doc_id",
        text: str = "text",
        block_bytes: int = BLOCK_BYTES,
        tile_sets: int = SETS_PER_TILE,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._tile_sets = tile_sets
        profiler = _Profiler(width, self._threshold)
        # 32-bit keys are enough: collisions only inflate shingle frequencies, and do so consistently across blocks.
        profiles = Corpus.of(docs, key, text, block_bytes).tally(
            profiler.mark,
            [SUM, MIN],
            profiler.describe,
            _PROFILES_SCHEMA,
            _BYTES_PER_WORD // 2,
            np.uint32,
        )
        self._profiles = materialize_iteration(profiles, "shingle-profiles")
        agg_exprs = F.min("address").alias("node"), F.min("doc_id").alias("first_id")
        self._sets = self._profiles.groupBy(*_SET_KEY_COLUMNS).agg(*agg_exprs)
        self._searched = self._profiles.where(F.size("cells") > 0).withColumnRenamed(
            "address", "node"
        )
        self._shipped = self._searched.select("node", *_MEASURES, "shingles")

    def _members(self) -> DataFrame:
        """Return one (`cell`, `indexed`, `node`) row per distinct set and assigned cell, with the set's statistics."""
        nodes = self._searched.join(self._sets, "node", "left_semi")
        return nodes.select(
            "node", "n_shingles", "unshared", "largest_partner", F.inline("cells")
        )

    def _tiles(
        self, roles: DataFrame, sets: DataFrame, max_scale: int = 1
    ) -> GroupedData:
        """Group `roles` into tiles so that every indexed/probing pair within a cell and side shares a tile.

        `roles` has columns (`cell`, `side`, `node`, `hub`, `indexed`, `probing`). Once a cell has a tile for every
        shuffle partition, its tile dimensions grow by up to a factor of `max_scale`.
        """
        num_partitions = int(
            roles.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        target_splits = 1 + math.isqrt(num_partitions)

        def count_splits(role: str, split_size: int) -> Column:
            base_splits = F.count_if(role) / split_size
            return F.ceil(
                F.greatest(
                    base_splits / max_scale, F.least(base_splits, F.lit(target_splits))
                )
            ).alias(f"{role}_parts")

        grid_shapes = roles.groupBy("cell", "side").agg(
            F.count("*").alias("nodes"),
            count_splits("indexed", self._tile_sets),
            count_splits("probing", self._tile_sets * _PROBING_PER_INDEXED),
        )
        grid_shapes = grid_shapes.where(
            "nodes > 1 AND indexed_parts > 0 AND probing_parts > 0"
        )
        split_ids = {
            f"{role}_part": F.pmod(F.xxhash64("node"), f"{role}_parts")
            for role in ("indexed", "probing")
        }
        assignments = join_lookup(
            roles.where("indexed OR probing"), grid_shapes, ["cell", "side"]
        ).withColumns(split_ids)
        row_tiles = "transform(sequence(0L, probing_parts - 1), part -> indexed_part * probing_parts + part)"
        column_tiles = "transform(sequence(0L, indexed_parts - 1), part -> part * probing_parts + probing_part)"
        tiles = assignments.join(sets, "node").selectExpr(
            "*",
            f"explode(array_union(IF(indexed, {row_tiles}, array()), IF(probing, {column_tiles}, array()))) AS tile",
        )
        indexed_in_tile = "indexed AND tile DIV probing_parts = indexed_part AS indexed"
        columns = ["cell", "side", "tile", "hub", *sets.columns, indexed_in_tile]
        # Assign a cell's tiles to partitions round-robin, since hash partitioning would colocate some full tiles.
        with_partition_id = tiles.selectExpr(
            *columns, f"int(pmod(hash(cell, side) + tile, {num_partitions})) AS task"
        )
        return with_partition_id.repartitionById(num_partitions, "task").groupBy(
            "task", "cell", "side", "tile"
        )

    def _screened(self, roles: DataFrame) -> DataFrame:
        """Filter `roles` to nodes that have a candidate match within their cell and side."""
        threshold = self._threshold
        set_stats = self._searched.select("node", *_MEASURES)

        def prefilter_tile(table: pa.Table) -> pa.Table:
            nodes = _Tile(table, threshold).hopeful_nodes()
            return (
                table.select(["cell", "side"])
                .slice(0, len(nodes))
                .append_column("node", pa.array(nodes))
            )

        tiles = self._tiles(roles, set_stats, _SCREENED_PER_SEARCHED)
        candidates = tiles.applyInArrow(
            prefilter_tile, "cell long, side int, node long"
        )
        return materialize_iteration(
            roles.join(candidates, candidates.columns, "left_semi"), "shingle-roles"
        )

    def _connect(self, roles: DataFrame, sets: DataFrame) -> DataFrame:
        """Return each tile's connected components as (`cell`, `node`, `root`, `anchored`).

        A node is `anchored` if it is in the same component as the tile's first row.
        """
        threshold = self._threshold

        def label_components(table: pa.Table) -> pa.Table:
            tile = _Tile(table, threshold)
            tile.connect()
            components = {
                "node": tile.nodes,
                "root": tile.nodes[tile.labels],
                "anchored": tile.labels == 0,
            }
            return pa.table({"cell": table["cell"], **components})

        schema = "cell long, node long, root long, anchored boolean"
        return materialize_iteration(
            self._tiles(roles, sets).applyInArrow(label_components, schema),
            "shingle-links",
        )

    def _hubs(self, members: DataFrame) -> DataFrame:
        """Select up to one tile of indexed nodes per cell as hubs, returning (`cell`, `node`, `hub`).

        A lower `hub` score means a more representative node. Oversized cells are hashed into `tile_sets` buckets and
        the best node is taken from each, so no task processes an entire cell.
        """
        indexed = members.where("indexed")
        oversized_cells = (
            indexed.groupBy("cell").count().where(F.col("count") > self._tile_sets)
        )
        bucket = F.when(F.isnull("count"), F.col("node")).otherwise(
            F.pmod(F.xxhash64("node"), F.lit(self._tile_sets))
        )
        buckets = join_lookup(indexed, oversized_cells, ["cell"], "left").groupBy(
            "cell", bucket
        )
        return buckets.agg(
            F.min(F.struct(F.col("unshared").alias("hub"), "node")).alias("best")
        ).select("cell", "best.*")

    def _links(self) -> DataFrame:
        """Return enough edges (`a`, `b`) to recover the connected components of the full similarity graph."""
        members = materialize_iteration(self._members(), "shingle-cells")
        members = materialize_iteration(
            members.join(self._hubs(members), ["cell", "node"], "left"), "shingle-hubs"
        )
        roles = members.selectExpr(
            "cell",
            "0 AS side",
            "node",
            "hub",
            "hub IS NOT NULL AS indexed",
            "true AS probing",
        )
        components = self._connect(roles, self._shipped)

        # In cells with indexed non-hub nodes, the remaining pairs must still be checked unless both nodes are anchored.
        non_hubs = members.where("hub IS NULL")
        min_sizes = (
            non_hubs.where("indexed")
            .groupBy("cell")
            .agg(F.min("n_shingles").alias("smallest"))
        )
        non_hubs = join_lookup(non_hubs, min_sizes, ["cell"]).where(
            "indexed OR largest_partner >= smallest"
        )
        if not non_hubs.isEmpty():
            anchored = components.where("anchored").select("cell", "node", "anchored")
            non_hubs = non_hubs.join(anchored, ["cell", "node"], "left").fillna(
                False, "anchored"
            )
            sides_expr = (
                "inline(array(struct(0 AS side, indexed, NOT anchored AS probing), "
                "struct(1 AS side, indexed AND NOT anchored AS indexed, anchored AS probing)))"
            )
            roles = self._screened(
                non_hubs.selectExpr("cell", "node", "hub", sides_expr)
            )
            candidate_nodes = Lookup.of(roles.select("node").distinct())
            components = components.unionByName(
                self._connect(roles, candidate_nodes.matching(self._shipped))
            )
        return components.selectExpr("node AS a", "root AS b")

    def groups(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `set_id` and `component_id` for each input row.

        `set_id` is the smallest ID with an identical shingle set, and `component_id` is the smallest ID in the same
        connected component. Both ignore null IDs.
        """
        with_components = self._sets.join(
            connected_components(self._links()), "node", "left"
        )
        sets = materialize_iteration(
            with_components.withColumn("component", F.coalesce("component", "node")),
            "shingle-sets",
        )
        labelled_sets = join_lookup(
            sets,
            sets.groupBy("component").agg(F.min("first_id").alias("component_id")),
            ["component"],
        )
        docs = self._profiles.select("doc_id", "n_shingles", *_SET_KEY_COLUMNS)
        labelled_docs = join_lookup(
            docs,
            labelled_sets.select(*_SET_KEY_COLUMNS, "first_id", "component_id"),
            _SET_KEY_COLUMNS,
        )
        return labelled_docs.selectExpr(
            "doc_id", "n_shingles", "first_id AS set_id", "component_id"
        )

    def _all_links(self) -> DataFrame:
        """Return one (`a`, `b`, `similarity`) edge for every pair of similar nodes."""
        threshold = self._threshold

        def find_edges(table: pa.Table) -> pa.Table:
            tile = _Tile(table, threshold)
            matches = np.array(list(tile.links())).reshape(-1, 3)
            endpoints = np.sort(tile.nodes[matches[:, :2].astype(np.int64)], axis=1)
            return pa.table(
                {
                    "a": endpoints[:, 0],
                    "b": endpoints[:, 1],
                    "similarity": matches[:, 2],
                }
            )

        members = materialize_iteration(self._members(), "shingle-cells")
        roles = members.selectExpr(
            "cell", "0 AS side", "node", "0 AS hub", "indexed", "true AS probing"
        )
        tiles = self._tiles(roles, self._shipped)
        return tiles.applyInArrow(
            find_edges, "a long, b long, similarity double"
        ).distinct()

    def pairs(self) -> DataFrame:
        """Return every matching pair of distinct sets, with their `set_id`s as `first` and `second`, and `similarity`.

        The number of pairs is quadratic in the size of a near-duplicate cluster; `groups` skips most of them.
        """
        edges = self._all_links()
        for endpoint in "ab":
            edges = edges.join(
                self._sets.selectExpr(
                    f"node AS {endpoint}", f"first_id AS id_{endpoint}"
                ),
                endpoint,
            )
        return edges.selectExpr(
            "least(id_a, id_b) AS first", "greatest(id_a, id_b) AS second", "similarity"
        )

    def link_counts(self) -> DataFrame:
        """Return `doc_id`, `set_id` and `n_links`, the number of other rows it matches directly, for each input row.

        Rows with identical sets are counted without generating pairs. Distinct sets are paired as in `pairs`, at the
        same cost.
        """
        agg_exprs = (
            F.min("address").alias("node"),
            F.min("doc_id").alias("set_id"),
            F.count("*").alias("copies"),
        )
        sets = materialize_iteration(
            self._profiles.groupBy(*_SET_KEY_COLUMNS).agg(*agg_exprs), "shingle-sets"
        )
        symmetric_edges_expr = "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
        edges = materialize_iteration(
            self._all_links().selectExpr(symmetric_edges_expr), "shingle-links"
        )
        neighbours = join_lookup(
            edges, sets.selectExpr("node AS other", "copies"), ["other"]
        )
        with_neighbours = sets.join(
            neighbours.groupBy("node").agg(F.sum("copies").alias("partners")),
            "node",
            "left",
        )
        counts = with_neighbours.selectExpr(
            *_SET_KEY_COLUMNS, "set_id", "copies - 1 + coalesce(partners, 0) AS n_links"
        )
        return join_lookup(
            self._profiles.select("doc_id", *_SET_KEY_COLUMNS), counts, _SET_KEY_COLUMNS
        ).select("doc_id", "set_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest ID in each `JaccardJoin` cluster, preserving all columns.

    Rows are identified by a 64-bit hash of ID and text, so unrelated texts are retained even if their IDs are null or
    duplicated. Within a cluster, null IDs sort last and the hash breaks ties. Texts with no words form singleton
    clusters and are retained. Rows with the same ID and text are deduplicated.
    """
    row_hash = F.xxhash64(key, text).alias("identity")
    clusters = JaccardJoin(
        docs.select(row_hash, F.col(text).alias("text")), threshold, width, "identity"
    ).groups()
    clusters = clusters.selectExpr("doc_id AS identity", "component_id").distinct()
    ids = docs.select(row_hash, F.col(key).cast("long").alias("id")).distinct()
    representative_hash = F.expr(
        "min(struct(id IS NULL AS unnamed, id, identity)).identity AS identity"
    )
    representatives = (
        ids.join(clusters, "identity").groupBy("component_id").agg(representative_hash)
    )
    # Partial aggregation deduplicates rows before the shuffle, so heavily duplicated rows do not cause skew.
    deduplicated = (
        docs.select(row_hash, F.struct("*").alias("row"))
        .groupBy("identity")
        .agg(F.first("row").alias("row"))
    )
    return deduplicated.join(representatives, "identity", "left_semi").select("row.*")
