"""T-occurrence search in inverted lists with DivideSkip (Li, Lu and Lu, 2008)."""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from vacancyflow.llm.arrays import flag_changes, runs_from_flags

# The paper's coefficient for weighing the cost of probing a long list against that of merging it.
_MU = 0.0085

NextCandidateFn = Callable[[int], int | None]


class InvertedIndex:
    """Maps each token to a sorted posting list of set IDs, stored as a slice of one flat list."""

    def __init__(self, sets: Sequence[np.ndarray]):
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self._starts, self._lengths = runs_from_flags(flag_changes(tokens[order]))
        self._tokens = tokens[order][self._starts]
        self._postings = (
            np.arange(len(sets))
            .repeat([len(token_set) for token_set in sets])[order]
            .tolist()
        )

    def search(
        self, query: np.ndarray, min_overlap: int, next_candidate: NextCandidateFn = int
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, exact overlap) for each set sharing at least `min_overlap` tokens with `query`, in ID order.

        `next_candidate(n)` returns the first eligible set ID at or after `n`, or None if there is none. Ineligible
        sets are skipped. The callback is invoked again after every result.
        """
        matches = np.minimum(
            np.searchsorted(self._tokens, query), len(self._tokens) - 1
        )
        matches = matches[self._tokens[matches] == query]
        if len(matches) < min_overlap:
            return
        matches = matches[np.argsort(-self._lengths[matches])]
        list_bounds = list(
            zip(
                self._starts[matches].tolist(),
                (self._starts[matches] + self._lengths[matches]).tolist(),
            )
        )
        long_count = min(
            min_overlap - 1,
            int(min_overlap / (_MU * math.log2(self._lengths[matches[0]]) + 1)),
        )
        long_list_bounds = list_bounds[:long_count]
        postings = self._postings
        for candidate, overlap in self._merge_skip(
            list_bounds[long_count:], min_overlap - long_count, next_candidate
        ):
            max_misses = overlap + long_count - min_overlap
            misses = 0
            for start, end in long_list_bounds:
                pos = bisect_left(postings, candidate, start, end)
                misses += pos == end or postings[pos] != candidate
                if misses > max_misses:
                    break
            else:
                yield candidate, overlap + long_count - misses

    def _merge_skip(
        self,
        list_bounds: list[tuple[int, int]],
        min_overlap: int,
        next_candidate: NextCandidateFn,
    ) -> Iterator[tuple[int, int]]:
        """Yield eligible sets in at least `min_overlap` lists, using a heap to skip those that cannot qualify."""
        postings = self._postings
        heap = [(postings[start], start, end) for start, end in list_bounds]
        heapify(heap)
        while (
            len(heap) >= min_overlap
            and (target := next_candidate(heap[0][0])) is not None
        ):
            popped = []
            if target == heap[0][0]:
                while heap and heap[0][0] == target:
                    popped.append(heappop(heap))
                if len(popped) >= min_overlap:
                    yield target, len(popped)
                    if (target := next_candidate(target + 1)) is None:
                        return
                else:
                    popped += [
                        heappop(heap) for _ in range(min_overlap - 1 - len(popped))
                    ]
                    target = heap[0][0]
            while heap and heap[0][0] < target:
                popped.append(heappop(heap))
            for _, start, end in popped:
                if (pos := bisect_left(postings, target, start, end)) < end:
                    heappush(heap, (postings[pos], pos, end))
