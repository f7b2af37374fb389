"""Exact branch-and-bound nearest-neighbour search within a task's tiles, using a packed bounding-box tree.

Offers are sorted so that similar ones are adjacent, then grouped recursively into bounding boxes over pay and words.
Each box gives a lower bound on the distance (`gap`) to its offers, so a query expands only boxes that could improve
its results. Words are encoded as bit signatures; collisions can loosen a bound but never invalidate it.
"""

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAY_STEP = 1.1
STEP_GAP = math.log(PAY_STEP)

# Tuning parameters for tree layout and per-task memory use. They do not affect the result.
_FANOUT = 4
_SIGNATURE_LANES = 4
_BAND_STEPS = 4
_SORTED_WORDS = 8
_RADII = (0.15, 0.25, 0.35, 0.45, 0.55, 0.7, 1.0, 2.0, math.inf)
_PAIRS_PER_BATCH = 4 * 1024 * 1024
_CELLS_PER_BATCH = 64 * 1024


class _Boxes(NamedTuple):
    """Bounding boxes of offers: tile range, pay range, minimum word count, and bitwise OR and AND of signatures."""

    first_tile: np.ndarray
    last_tile: np.ndarray
    low_step: np.ndarray
    high_step: np.ndarray
    size: np.ndarray
    some: np.ndarray
    every: np.ndarray

    def take(self, indices: np.ndarray) -> "_Boxes":
        return _Boxes(*(field.take(indices, axis=-1) for field in self))

    def parents(self) -> "_Boxes":
        reducers = (
            np.minimum,
            np.maximum,
            np.minimum,
            np.maximum,
            np.minimum,
            np.bitwise_or,
            np.bitwise_and,
        )
        starts = np.arange(0, len(self.size), _FANOUT)
        return _Boxes(
            *(
                reducer.reduceat(field, starts, axis=-1)
                for reducer, field in zip(reducers, self)
            )
        )


class Pairs(NamedTuple):
    """Query-offer index pairs with their distance, or query-box index pairs with a lower bound on it."""

    search: np.ndarray
    offer: np.ndarray
    gap: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Pairs":
        """Select the pairs at the given indices."""
        return Pairs(*(field[indices] for field in self))

    def where(self, mask: np.ndarray) -> "Pairs":
        """Filter the pairs by a boolean mask."""
        return self.take(mask.nonzero()[0])

    def joined(self, *others: "Pairs") -> "Pairs":
        """Concatenate these pairs with `others`."""
        return Pairs(*map(np.concatenate, zip(self, *others)))


def _ranks(column: pa.ChunkedArray) -> np.ndarray:
    return pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64)


def _count_set_bits(lanes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(lanes).sum(axis=0, dtype=np.int64)


def _positions_within_runs(keys: np.ndarray) -> np.ndarray:
    return np.arange(len(keys)) - np.searchsorted(keys, keys)


class OfferTree:
    """A search tree that matches queries (rows flagged `searching`) to offers (all other rows) in the same `tile`.

    The input may span any number of tiles. Every row has distinct `words` and a `pay_step`. Offers also have an `id`
    and an `employer`. Queries have a maximum distance, `reach`, and can set `needs_word` to require a shared word.
    `bounds` and `comparisons` count the box bounds and exact distances evaluated.
    """

    def __init__(self, table: pa.Table):
        self._tiles, self._ids, self._employers = (
            _ranks(table[name]) for name in ("tile", "id", "employer")
        )
        self._steps = table["pay_step"].to_numpy()
        self._reach = table["reach"].fill_null(np.inf).to_numpy().copy()
        self._needs_word, is_query = (
            table[name].fill_null(False).to_numpy()
            for name in ("needs_word", "searching")
        )
        self.bounds = self.comparisons = 0

        word_lists = table["words"].combine_chunks()
        row_ids = pc.list_parent_indices(word_lists).to_numpy()
        vocabulary, word_ids = np.unique(
            word_lists.flatten().to_numpy(), return_inverse=True
        )
        self._stride = max(1, len(vocabulary))
        self._sizes = np.bincount(row_ids, minlength=len(table))
        self._entries, self._starts = (
            np.sort(row_ids * self._stride + word_ids),
            self._sizes.cumsum() - self._sizes,
        )
        self._bits = bits = np.zeros(
            (min(_SIGNATURE_LANES, 1 + len(vocabulary) // 64), len(table)), np.uint64
        )
        np.bitwise_or.at(
            bits,
            (word_ids // 64 % len(bits), row_ids),
            np.uint64(1) << (word_ids % 64).astype(np.uint64),
        )
        row_boxes = _Boxes(
            self._tiles, self._tiles, self._steps, self._steps, self._sizes, bits, bits
        )

        order = self._alike_together(row_ids, word_ids)
        self._searches = order[is_query[order]]
        self._offers = order[~is_query[order]]
        self._levels = [row_boxes.take(self._offers)]
        while len(self._levels[-1].size) > 1:
            self._levels.append(self._levels[-1].parents())

    def _alike_together(self, row_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return row indices sorted by tile, pay band and words.

        Words are ordered by ascending frequency within the tile, except that those too rare to fill a box go last.
        """
        _, term_ids, counts = np.unique(
            self._tiles[row_ids] * self._stride + word_ids,
            return_inverse=True,
            return_counts=True,
        )
        word_ranks = np.lexsort((counts, counts < 2 * _FANOUT)).argsort()[term_ids]
        word_ranks = word_ranks[np.lexsort((word_ranks, row_ids))]
        positions = _positions_within_runs(row_ids)
        sort_keys = np.full((_SORTED_WORDS, len(self._sizes)), -1)
        in_prefix = positions < _SORTED_WORDS
        sort_keys[positions[in_prefix], row_ids[in_prefix]] = word_ranks[in_prefix]
        return np.lexsort(
            (self._steps, *sort_keys[::-1], self._steps // _BAND_STEPS, self._tiles)
        )

    def _gaps(
        self,
        query: np.ndarray,
        overlap: np.ndarray,
        union: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        distances = 1 - overlap / np.maximum(union, 1) + steps * STEP_GAP
        return np.where((overlap == 0) & self._needs_word[query], np.nan, distances)

    def _bounded(self, query: np.ndarray, box: np.ndarray, level: _Boxes) -> Pairs:
        """Compute distance lower bounds for query-box pairs, pruning boxes outside the query's tile or `reach`.

        Each signature bit set on only one side implies at least one word unique to that side.
        """
        tile = self._tiles[query]
        in_tile = (level.first_tile[box] <= tile) & (tile <= level.last_tile[box])
        query, box = query[in_tile], box[in_tile]
        self.bounds += len(query)
        bits = self._bits.take(query, axis=1)
        size = self._sizes[query]
        step = self._steps[query]
        max_overlap = size - _count_set_bits(bits & ~level.some.take(box, axis=1))
        min_extra_words = np.maximum(
            _count_set_bits(level.every.take(box, axis=1) & ~bits),
            level.size[box] - max_overlap,
        )
        steps = np.maximum(
            np.maximum(level.low_step[box] - step, step - level.high_step[box]), 0
        )
        return self._in_reach(
            Pairs(
                query,
                box,
                self._gaps(query, max_overlap, size + min_extra_words, steps),
            )
        )

    def _children(self, boxes: Pairs, child_level: _Boxes) -> Iterator[Pairs]:
        for start in range(0, len(boxes.search), _CELLS_PER_BATCH):
            batch = boxes.take(slice(start, start + _CELLS_PER_BATCH))
            children = batch.offer[:, None] * _FANOUT + np.arange(_FANOUT)
            exists = children < len(child_level.size)
            yield self._bounded(
                batch.search[exists.nonzero()[0]], children[exists], child_level
            )

    def _in_reach(self, pairs: Pairs) -> Pairs:
        return pairs.where(pairs.gap <= self._reach[pairs.search])

    def _common_words(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sizes = self._sizes[left]
        pair_ids = np.arange(len(left)).repeat(sizes)
        entries = self._entries[
            np.arange(len(pair_ids))
            + (self._starts[left] + sizes - sizes.cumsum())[pair_ids]
        ]
        lookup_keys = entries + ((right - left) * self._stride)[pair_ids]
        is_match = (
            self._entries.take(np.searchsorted(self._entries, lookup_keys), mode="clip")
            == lookup_keys
        )
        return np.bincount(pair_ids[is_match], minlength=len(left))

    def _compare(self, query: np.ndarray, offer: np.ndarray) -> Pairs:
        self.comparisons += len(query)
        batches = np.array_split(
            np.stack([query, offer]),
            1 + self._sizes[query].sum() // _CELLS_PER_BATCH,
            axis=1,
        )
        overlap = np.concatenate([self._common_words(*batch) for batch in batches])
        union = self._sizes[query] + self._sizes[offer] - overlap
        steps = abs(self._steps[query] - self._steps[offer])
        return self._in_reach(
            Pairs(query, offer, self._gaps(query, overlap, union, steps))
        )

    def _shortlist(self, pairs: Pairs, count: int) -> Pairs:
        """Keep the best pair from each of the `count` nearest employers per query.

        Once a query has `count` results, its maximum distance is tightened to that of the last one.
        """
        pairs = pairs.take(
            np.lexsort((self._ids[pairs.offer], pairs.gap, pairs.search))
        )
        dedup_keys = (
            pairs.search * (len(self._employers) + 1) + self._employers[pairs.offer]
        )
        pairs = pairs.take(np.sort(np.unique(dedup_keys, return_index=True)[1]))
        ranks = _positions_within_runs(pairs.search)
        kth_nearest = pairs.where(ranks == count - 1)
        self._reach[kth_nearest.search] = kth_nearest.gap
        return pairs.where(ranks < count)

    def _search(self, queries: np.ndarray, count: int) -> Pairs:
        """Expand boxes within an increasing radius, so that nearby offers are found first and prune the rest."""
        root = self._bounded(queries, np.zeros_like(queries), self._levels[-1])
        best = root.take(slice(0))
        frontier = [best] * (len(self._levels) - 1) + [root]
        for radius in _RADII:
            for level in reversed(range(len(frontier))):
                boxes = self._in_reach(frontier[level])
                to_expand, frontier[level] = boxes.where(
                    boxes.gap <= radius
                ), boxes.where(boxes.gap > radius)
                if level:
                    frontier[level - 1] = frontier[level - 1].joined(
                        *self._children(to_expand, self._levels[level - 1])
                    )
                else:
                    candidates = self._compare(
                        to_expand.search, self._offers[to_expand.offer]
                    )
                    best = self._shortlist(best.joined(candidates), count)
        return best

    def nearest(self, count: int) -> Pairs:
        """Return the `count` nearest offers per query, at most one per employer, breaking ties by lowest id."""
        offer_counts = np.bincount(
            self._tiles[self._offers], minlength=len(self._tiles) + 1
        )[self._tiles[self._searches]]
        queries = self._searches[offer_counts > 0]
        batch_ids = offer_counts[offer_counts > 0].cumsum() // _PAIRS_PER_BATCH
        batches = np.split(queries, np.flatnonzero(np.diff(batch_ids)) + 1)
        return Pairs.joined(*(self._search(batch, count) for batch in batches))
