"""NumPy and Arrow helpers for the work inside a task."""

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges `start, ..., start + length - 1`, one range after the other."""
    ends = lengths.cumsum()
    return (starts - ends + lengths).repeat(lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_item_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For each position, the item in which it lies."""
    return np.searchsorted(offsets, positions, side="right") - 1


def runs_from_flags(opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs that begin at each true flag."""
    starts = opens.nonzero()[0]
    lengths = np.empty_like(starts)
    lengths[:-1] = starts[1:] - starts[:-1]
    lengths[-1:] = len(opens) - starts[-1:]
    return starts, lengths


def flag_changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value's number, in order of first appearance, and where each number first appears.

    Sorting takes a fraction of the memory of a hash table.
    """
    order = values.argsort()
    starts, lengths = runs_from_flags(flag_changes(values[order]))
    firsts = np.minimum.reduceat(order, starts)
    is_first = np.zeros(len(values), bool)
    is_first[firsts] = True
    numbers = np.empty(len(values), np.int32)
    numbers[order] = (is_first.cumsum(dtype=np.int32) - 1)[firsts].repeat(lengths)
    return numbers, is_first.nonzero()[0]


def find_true_spans(
    flags: np.ndarray, borders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true flags that cross none of the `borders`."""
    before = np.concatenate([[False], flags])
    after = np.concatenate([flags, [False]])
    opens, closes = after & ~before, before & ~after
    opens[borders], closes[borders] = after[borders], before[borders]
    return opens.nonzero()[0], closes.nonzero()[0]


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of `size` positions, whether one of the intervals holds it."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.add.at(depth, ends, np.int32(-1))
    return depth.cumsum(out=depth)[:-1] > 0


def iter_batch_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items that each weigh at most `limit`, or else hold a single item."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(find_item_indices(offsets, offsets[first] + limit)))
        yield first, last
        first = last


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a bijection of 64-bit words in which every bit affects every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_view(data: np.ndarray, kind: str) -> np.ndarray:
    """A view of bytes as overlapping values of the type `kind`, one at each position where it fits."""
    count = max(0, len(data) - np.dtype(kind).itemsize + 1)
    return np.ndarray(count, kind, np.ascontiguousarray(data), strides=(1,))


def unpack_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column laid end to end, and each value's offset. Null is empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose values are the bytes of `data[offsets[i]:offsets[i + 1]]`."""
    row_bytes = data.itemsize * int(np.prod(data.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * row_bytes),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about `limit` bytes of a text column, to bound working memory."""
    for batch in batches:
        for first, last in iter_batch_ranges(unpack_binary(batch[column])[1], limit):
            yield batch.slice(first, last - first)


def release_memory() -> None:
    """Hand freed memory back to the system. A worker is reused, and would keep the peak of each of its allocators."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)
