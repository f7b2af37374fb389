"""An ordered tree as balanced parentheses, navigated with a range min-max tree (Navarro and Sadakane, 2014).

A depth-first traversal writes a 1 on entering a node and a 0 on leaving it. The excess at a position is the
number of ones minus the number of zeros, up to and including that position. All operations are vectorised.
"""

import numpy as np

from vacancyflow.llm.arrays import lengths_to_offsets

_BLOCK_BYTES = 8
_NOT_FOUND = -1


def _build_byte_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build per-byte lookup tables for rank, excess, and the first bit at or after a start bit with a given excess."""
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.int8)
    excess = (2 * bits - 1).cumsum(axis=1, dtype=np.int8)
    # The last axis is indexed by excess, from -9 to 9. Negative values index from the end.
    first_match = np.full((256, 9, 19), _NOT_FOUND, np.int8)
    for bit in reversed(range(8)):
        first_match[np.arange(256), : bit + 1, excess[:, bit]] = bit
    return bits.cumsum(axis=1, dtype=np.int8) - bits, excess, first_match


_ONES_BEFORE, _EXCESS, _FIRST_WITH = _build_byte_tables()


class RankBitVector:
    """A packed bit vector that supports rank queries, zero-padded to a whole number of blocks."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.bytes = np.pad(packed, (0, _BLOCK_BYTES - len(packed) % _BLOCK_BYTES))
        self.ones_before_byte = lengths_to_offsets(
            _ONES_BEFORE[self.bytes, 7] + (self.bytes >> 7)
        )[:-1]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        return (
            self.ones_before_byte[positions >> 3]
            + _ONES_BEFORE[self.bytes[positions >> 3], positions & 7]
        )


class BalancedParentheses:
    """A tree whose nodes are identified by the positions in `opens`. A position's rank is its node's preorder index."""

    def __init__(self, bits: np.ndarray):
        self.opens = np.flatnonzero(bits)
        self._bits = RankBitVector(bits)
        self._leaf_pairs = RankBitVector(bits[:-1] & ~bits[1:])
        self._excess_before_byte = 2 * self._bits.ones_before_byte - 8 * np.arange(
            len(self._bits.bytes)
        )

        # A complete binary tree over the blocks, in heap order, stores the minimum and maximum excess of each range.
        block_count = len(self._bits.bytes) // _BLOCK_BYTES
        self._first_block = 1 << (block_count - 1).bit_length()
        self._least = self._extremes(np.minimum, np.iinfo(np.int64).max)
        self._greatest = self._extremes(np.maximum, np.iinfo(np.int64).min)

    def _extremes(self, reducer: np.ufunc, identity: int) -> np.ndarray:
        by_byte = (
            self._excess_before_byte + reducer.reduce(_EXCESS, axis=1)[self._bits.bytes]
        )
        by_block = reducer.reduce(by_byte.reshape(-1, _BLOCK_BYTES), axis=1)
        levels = [
            np.pad(
                by_block,
                (0, self._first_block - len(by_block)),
                constant_values=identity,
            )
        ]
        while len(levels[0]) > 1:
            levels.insert(0, reducer(levels[0][::2], levels[0][1::2]))
        return np.concatenate([[identity], *levels])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of opening parentheses before each position."""
        return self._bits.rank(positions)

    def leaf_rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of leaves, i.e. "()" pairs, that open before each position."""
        return self._leaf_pairs.rank(positions)

    def excess(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of parentheses still open after each position."""
        return 2 * self.rank(positions + 1) - positions - 1

    def _scan(self, starts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Scan byte by byte from each start to the end of its block for the first position with the target excess."""
        matches = np.full(len(starts), _NOT_FOUND)
        pending = np.arange(len(starts))
        byte, bit = starts >> 3, starts & 7
        while len(pending):
            relative_targets = np.clip(
                targets[pending] - self._excess_before_byte[byte], -9, 9
            )
            match_bit = _FIRST_WITH[self._bits.bytes[byte], bit, relative_targets]
            matches[pending[match_bit != _NOT_FOUND]] = (8 * byte + match_bit)[
                match_bit != _NOT_FOUND
            ]
            should_continue = (match_bit == _NOT_FOUND) & (
                (byte + 1) % _BLOCK_BYTES > 0
            )
            pending = pending[should_continue]
            byte = byte[should_continue] + 1
            bit = 0
        return matches

    def _holds(self, ranges: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Check whether each range contains its target. Excess changes in steps of one, so a min/max check suffices."""
        return (self._least[ranges] <= targets) & (targets <= self._greatest[ranges])

    def _next_block(self, blocks: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Find the next block with the target excess: ascend until a right sibling contains it, then descend."""
        ranges = blocks + self._first_block
        pending = np.arange(len(blocks))
        while len(pending):
            current = ranges[pending]
            if (current == 1).any():
                raise ValueError(
                    "the parentheses never reach the excess that is looked for"
                )
            in_right_sibling = (current % 2 == 0) & self._holds(
                current | 1, targets[pending]
            )
            ranges[pending] = np.where(in_right_sibling, current + 1, current // 2)
            pending = pending[~in_right_sibling]
        while len(internal := np.flatnonzero(ranges < self._first_block)):
            ranges[internal] = 2 * ranges[internal] + ~self._holds(
                2 * ranges[internal], targets[internal]
            )
        return ranges - self._first_block

    def _forward(self, positions: np.ndarray, delta: int) -> np.ndarray:
        """Search forward from each position for the first one where the excess has changed by `delta`."""
        starts = positions + 1
        targets = self.excess(positions) + delta
        matches = self._scan(starts, targets)
        is_unmatched = matches == _NOT_FOUND
        blocks = self._next_block(
            starts[is_unmatched] // (8 * _BLOCK_BYTES), targets[is_unmatched]
        )
        matches[is_unmatched] = self._scan(
            blocks * 8 * _BLOCK_BYTES, targets[is_unmatched]
        )
        return matches

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Return the position of each node's closing parenthesis. The pair encloses the node's subtree."""
        return self._forward(opens, -1)

    def parent_close(self, opens: np.ndarray) -> np.ndarray:
        """Return the position of the closing parenthesis of each node's parent. Undefined for the root."""
        return self._forward(opens, -2)
