"""Vectorized whitespace tokenization and Rabin-Karp hashing of word sequences."""

from dataclasses import dataclass

import numpy as np

from vacancyflow.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    sliding_view,
    find_true_spans,
)

# Odd bases for two independent hash functions.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in an array of UTF-8 bytes."""
    return data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts concatenated in `data`, split on ASCII whitespace.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` contains the words from `offsets[t]` up to `offsets[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, text_offsets: np.ndarray) -> "Words":
        """Tokenize the texts that start at `text_offsets`."""
        starts, ends = find_true_spans(
            (data != 0x20) & (data - np.uint8(0x09) > 4), text_offsets
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, bases: tuple[int, ...] = HASH_BASES) -> list[np.ndarray]:
        """Compute a 64-bit hash of every word for each base by summing the hashes of its 8-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) // 8
        byte_offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * 8
        padded = np.concatenate([self.data, np.zeros(7, np.uint8)])
        bytes_left = (lengths.repeat(chunk_counts) - byte_offsets).astype(np.uint64)
        excess_bits = (np.uint64(8) - np.minimum(bytes_left, np.uint64(8))) * np.uint64(
            8
        )
        chunks = (
            sliding_view(padded, "<u8")[self.starts.repeat(chunk_counts) + byte_offsets]
            << excess_bits
        )
        word_offsets = lengths_to_offsets(chunk_counts)[:-1]
        return [
            np.add.reduceat(
                splitmix64(chunks ^ splitmix64(bytes_left * np.uint64(b))), word_offsets
            )
            for b in bases
        ]

    def sequence_hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> list[np.ndarray]:
        """Compute two independent Rabin-Karp hashes for each sequence of `lengths` words beginning at `starts`.

        Each hash is a polynomial in the base, modulo 2^64, with the word hashes as coefficients. It is computed
        from prefix sums in constant time, then mixed so that sums of hashes are not linear in the words.
        """
        hashes = []
        for base, coefficients in zip(HASH_BASES, self.hashes()):
            prefix_sums = np.zeros(len(coefficients) + 1, np.uint64)
            np.cumsum(
                coefficients * _powers(base, len(coefficients)), out=prefix_sums[1:]
            )
            inverse_powers = _powers(pow(base, -1, 2**64), len(coefficients))[starts]
            hashes.append(
                splitmix64(
                    (prefix_sums[starts + lengths] - prefix_sums[starts])
                    * inverse_powers
                )
            )
        return hashes
