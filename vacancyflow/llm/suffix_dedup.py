"""Exact substring deduplication: remove long byte strings that repeat in a corpus, using suffix arrays.

A single suffix array over a large corpus would not fit on one machine, so Spark first co-locates candidate matches.
A window is a substring of the minimum length that counts as a duplicate, and a probe is half as long.

1. Compute each probe's anchor, the minimum hash of its n-grams (a minimizer), and count anchors across the corpus.
   A window containing a probe with a unique anchor cannot be a duplicate and is filtered out.
2. Shuffle runs of windows, as text segments, by their minimum anchor, which is the same for identical windows.
3. Build a suffix array over each anchor's segments so that identical windows are adjacent, then compare their bytes.
4. Salt skewed anchors (those with many segments) into several parts. Each part's suffix array yields one digest per
   distinct window, and aggregating the digests identifies the windows that are unique across all parts.

Two substring lengths can be searched in one pass. The shorter is then the window length, segments include enough
text for the longer, and both use the same suffix arrays.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyflow.llm.arrays import (
    iter_batch_ranges,
    flag_changes,
    coverage_mask,
    lengths_to_offsets,
    find_item_indices,
    pack_binary,
    concat_ranges,
    runs_from_flags,
    splitmix64,
    sliding_view,
    find_true_spans,
    unpack_binary,
)
from vacancyflow.llm.blocks import (
    BLOCK_BYTES,
    SUM,
    Block,
    Corpus,
    FingerprintOccurrences,
    group_spans_by_document,
)
from vacancyflow.llm.suffix_array import build_suffix_arrays

MIN_REPEAT_BYTES = 400
# Fifty three-letter words plus spaces, so that any longer passage of prose is detected.
MIN_PASSAGE_BYTES = 200
PART_SEGMENTS = 32

_SEGMENT_WINDOWS = 2048
_TEXT_BYTES_PER_SHARD = 12 * 1024 * 1024
_SORT_BATCH_BYTES = 1024 * 1024
_CACHE_BLOCK_SIZE = 32 * 1024

# A block's segments are shuffled as one row per shard: a header per segment, plus all their text compressed together.
_PACKED_SEGMENTS_SCHEMA = "shard int, heads binary, text binary"
_HEADER_DTYPE = np.dtype(
    [
        ("part", "i8"),
        ("split", "?"),
        ("address", "i8"),
        ("origin", "i8"),
        ("windows", "i2"),
        ("bytes", "i4"),
    ]
)
_MATCHES_SCHEMA = (
    "rule long, digest binary, copies long, witness long, address long, windows long"
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_RESULT_SCHEMA = (
    f"doc_id long, n_bytes long, n_removed long, removed {_SPANS_TYPE}, kept binary"
)

# Sentinel `witness` value for a substring with more than one source.
_MULTIPLE_SOURCES = -1
_MIN_MAX_AGGS = ("min", "max")


class _DuplicateRule(NamedTuple):
    """A substring of `length` bytes is a duplicate if it has two sources: positions or, with `across`, documents."""

    name: str
    length: int
    across: bool


class _Anchors(NamedTuple):
    """Runs of consecutive probes within a document that share an anchor."""

    keys: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _pack_segments(data: np.ndarray, headers: np.ndarray, shard_count: int) -> pa.Table:
    headers = headers[np.lexsort((headers["part"], headers["part"] % shard_count))]
    shard_starts, sizes = runs_from_flags(flag_changes(headers["part"] % shard_count))
    starts = headers["address"] & 0xFFFFFFFF
    texts = [
        data.data[start:end]
        for start, end in zip(starts.tolist(), (starts + headers["bytes"]).tolist())
    ]
    compressed = [
        pa.compress(b"".join(texts[a:b]), "zstd", asbytes=True)
        for a, b in zip(shard_starts, shard_starts + sizes)
    ]
    shard_ids = (headers["part"][shard_starts] % shard_count).astype(np.int32)
    packed_headers = pack_binary(
        headers.view(np.uint8), lengths_to_offsets(sizes) * _HEADER_DTYPE.itemsize
    )
    return pa.table(
        {
            "shard": shard_ids,
            "heads": packed_headers,
            "text": pa.array(compressed, pa.binary()),
        }
    )


def _unpack_segments(packed_segments: pa.Table) -> pa.Table:
    """Decompress packed segments into one row per `segment`, with its header fields as columns."""
    header_bytes, header_offsets = unpack_binary(packed_segments["heads"])
    headers = header_bytes.view(_HEADER_DTYPE)
    offsets = lengths_to_offsets(headers["bytes"])
    sizes = np.diff(offsets[header_offsets // _HEADER_DTYPE.itemsize]).tolist()
    text = b"".join(
        pa.decompress(blob.as_buffer(), size, "zstd")
        for blob, size in zip(packed_segments["text"], sizes)
    )
    fields = {name: headers[name].copy() for name in _HEADER_DTYPE.names}
    return pa.table(
        {**fields, "segment": pack_binary(np.frombuffer(text, np.uint8), offsets)}
    )


class _WindowMatcher:
    """Executor-side steps of the duplicate search. The window length is that of the shortest rule in `rules`."""

    def __init__(
        self, rules: Sequence[_DuplicateRule], part_segments: int, shard_count: int
    ):
        self.rules = rules
        self.part_segments = part_segments
        self.shards = shard_count
        self.length = length = min(rule.length for rule in rules)
        self.reach = max(rule.length for rule in rules)
        self.probe = (length + 1) // 2
        self.gram = 8 << max(0, int(math.log2(length / 48)))
        self.grams_per_probe = self.probe - self.gram + 1
        self.probes_per_window = length - self.probe + 1

    def _probe_anchors(self, data: np.ndarray) -> np.ndarray:
        hashes, width = sliding_view(data, "<u8"), 8
        while width < self.gram:
            hashes = splitmix64(hashes[:-width]) + hashes[width:]
            width = 2 * width
        return _sliding_min(splitmix64(hashes), self.grams_per_probe)

    def mark(self, block: Block) -> tuple[FingerprintOccurrences, _Anchors]:
        """Emit one fingerprint per run of probes. A run too long for one occurrence of its anchor counts as several."""
        probe_count = max(0, len(block.data) - self.probe + 1)
        anchors = np.empty(probe_count, np.uint64)
        for start in range(0, probe_count, _CACHE_BLOCK_SIZE):
            chunk = block.data[start : start + _CACHE_BLOCK_SIZE + self.probe - 1]
            anchors[start : start + _CACHE_BLOCK_SIZE] = self._probe_anchors(chunk)
        probe_ends = np.maximum(block.offsets[:-1], block.offsets[1:] - self.probe + 1)
        boundaries = np.concatenate([block.offsets, probe_ends])
        is_run_start = flag_changes(anchors)
        is_run_start[boundaries[boundaries < probe_count]] = True
        starts, lengths = runs_from_flags(is_run_start)
        in_document = starts < probe_ends[find_item_indices(block.offsets, starts)]
        runs = _Anchors(
            anchors[starts[in_document]], starts[in_document], lengths[in_document]
        )
        return (
            FingerprintOccurrences(
                runs.keys,
                splitmix64(runs.keys),
                [-(-runs.lengths // self.grams_per_probe)],
            ),
            runs,
        )

    def segments(self, block: Block, runs: _Anchors, totals: np.ndarray) -> pa.Table:
        """Pack the windows with no unique anchor into segments, assigning each to a salted part of its anchor."""
        is_shared = totals[:, 0] > 1
        keys, starts, lengths = (column[is_shared] for column in runs)
        # Replace anchors with their ranks, which fit a narrower dtype and index into the anchor counts.
        keys, first_run, ranks = np.unique(keys, return_index=True, return_inverse=True)
        part_counts = -(-totals[is_shared, 0][first_run] // self.part_segments)
        probes = concat_ranges(starts, lengths)
        min_ranks = _sliding_min(
            ranks.astype(np.int32).repeat(lengths), self.probes_per_window
        )
        is_contiguous = (
            probes[self.probes_per_window - 1 :] - probes[: len(min_ranks)]
            == self.probes_per_window - 1
        )
        windows = probes[: len(min_ranks)][is_contiguous]
        min_ranks = min_ranks[is_contiguous]

        is_span_start = flag_changes(windows - np.arange(len(windows)))
        span_starts, span_lengths = runs_from_flags(is_span_start)
        is_segment_start = flag_changes(min_ranks) | is_span_start
        run_starts, run_lengths = runs_from_flags(is_segment_start)
        is_segment_start[
            concat_ranges(np.zeros_like(run_starts), run_lengths) % _SEGMENT_WINDOWS
            == 0
        ] = True
        first_windows, window_counts = runs_from_flags(is_segment_start)
        anchor_ranks = min_ranks[first_windows]
        starts = windows[first_windows]
        addresses = block.addresses(starts)
        salt = splitmix64(addresses.view(np.uint64)) % part_counts[anchor_ranks].astype(
            np.uint64
        )
        # A longer duplicate cannot extend past its contiguous span of candidate windows.
        span_ends = windows[span_starts + span_lengths - 1] + self.length
        ends = np.minimum(
            starts + window_counts + self.reach - 1,
            span_ends[find_item_indices(span_starts, first_windows)],
        )
        part_keys = (splitmix64(keys[anchor_ranks]) + salt).view(np.int64)
        origins = block.addresses(find_item_indices(block.offsets, starts))
        headers = np.rec.fromarrays(
            [
                part_keys,
                part_counts[anchor_ranks] > 1,
                addresses,
                origins,
                window_counts,
                ends - starts,
            ],
            _HEADER_DTYPE,
        )
        return _pack_segments(block.data, np.asarray(headers), self.shards)

    def find_repeats(self, packed_segments: pa.Table) -> pa.Table:
        """Return the runs of duplicate substrings in one shard, plus substring digests for salted anchors."""
        grouped = _unpack_segments(packed_segments).group_by(
            ["part", "windows", "segment"], use_threads=False
        )
        min_max_aggs = [
            (name, agg) for name in ("address", "origin") for agg in ("min", "max")
        ]
        distinct = grouped.aggregate(
            [("address", "list"), ("split", "any"), *min_max_aggs]
        ).sort_by("part")
        part_starts, sizes = runs_from_flags(flag_changes(distinct["part"].to_numpy()))
        # Skip sorting an unsalted part if every segment has an exact duplicate in another document.
        is_single_doc = (
            distinct["origin_min"].to_numpy() == distinct["origin_max"].to_numpy()
        )
        needs_sort = np.logical_or.reduceat(
            is_single_doc | distinct["split_any"].to_numpy(), part_starts
        )
        matches = list(
            _Segments(distinct.filter(~needs_sort.repeat(sizes))).all_repeated(
                self.rules
            )
        )

        # Batch parts of similar size together, since they take a similar number of sort steps.
        offsets = unpack_binary(distinct["segment"])[1]
        part_starts = part_starts[needs_sort]
        sizes = sizes[needs_sort]
        part_bytes = offsets[part_starts + sizes] - offsets[part_starts]
        order = np.argsort(part_bytes)
        for start, end in iter_batch_ranges(
            lengths_to_offsets(part_bytes[order]), _SORT_BATCH_BYTES
        ):
            batch = distinct.take(
                concat_ranges(part_starts[order[start:end]], sizes[order[start:end]])
            )
            matches += _Segments(batch).search(self.rules)
        return pa.concat_tables(matches)

    def cut(self, block: Block, matches: pa.Table) -> pa.Table:
        """Return each rule's duplicate spans, and the texts with the first rule's spans removed."""
        columns = {"doc_id": block.ids, "n_bytes": np.diff(block.offsets)}
        for rule_index, rule in enumerate(self.rules):
            is_duplicate = _duplicate_byte_mask(
                block,
                matches.filter(matches["rule"].to_numpy() == rule_index),
                rule.length,
            )
            starts, ends = find_true_spans(is_duplicate, block.offsets)
            columns[f"n_{rule.name}"] = np.diff(
                lengths_to_offsets(ends - starts)[
                    np.searchsorted(starts, block.offsets)
                ]
            )
            columns[rule.name] = group_spans_by_document(starts, ends, block.offsets)
            if rule_index == 0:
                columns["kept"] = block.without(is_duplicate)
        return pa.table(columns)


class _Segments:
    """Concatenated distinct segments of complete parts, each with the addresses of all its occurrences."""

    def __init__(self, distinct: pa.Table):
        self._table = distinct
        self._data, self._offsets = unpack_binary(distinct["segment"])
        address_lists = distinct["address_list"].combine_chunks()
        self._addresses = address_lists.flatten().to_numpy()
        self._copies = address_lists.value_lengths().to_numpy()

    def _string_counts(self, rule: _DuplicateRule) -> np.ndarray:
        """Count the windows in each segment that start a substring of the rule's length."""
        return np.clip(
            np.diff(self._offsets) - rule.length + 1,
            0,
            self._table["windows"].to_numpy(),
        )

    def _runs(
        self, rule_index: int, starts: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Expand each run of duplicate substrings into one match per occurrence of its segment."""
        segment_indices = find_item_indices(self._offsets, starts)
        copy_counts = self._copies[segment_indices]
        copy_starts = self._addresses[
            concat_ranges(
                lengths_to_offsets(self._copies)[segment_indices], copy_counts
            )
        ]
        addresses = copy_starts + (starts - self._offsets[segment_indices]).repeat(
            copy_counts
        )
        return _build_matches_table(
            rule_index,
            pa.nulls(len(addresses), pa.binary()),
            1,
            0,
            addresses,
            counts.repeat(copy_counts),
        )

    def all_repeated(self, rules: Sequence[_DuplicateRule]) -> Iterator[pa.Table]:
        """Yield matches for segments already known to be duplicates."""
        for rule_index, counts in enumerate(map(self._string_counts, rules)):
            yield self._runs(
                rule_index, self._offsets[:-1][counts > 0], counts[counts > 0]
            )

    def _differs(self, positions: np.ndarray, length: int) -> np.ndarray:
        substrings = sliding_view(self._data, f"S{length}")
        differs_from_previous = np.ones(len(positions), bool)
        for start in range(0, len(positions), _CACHE_BLOCK_SIZE):
            chunk = substrings[positions[start : start + _CACHE_BLOCK_SIZE + 1]]
            differs_from_previous[start + 1 : start + _CACHE_BLOCK_SIZE + 1] = (
                chunk[1:] != chunk[:-1]
            )
        return differs_from_previous

    def search(self, rules: Sequence[_DuplicateRule]) -> Iterator[pa.Table]:
        """Yield matches from each part's suffix array, where identical substrings of any length are adjacent."""
        data = self._data
        offsets = self._offsets
        is_salted = self._table["split_any"].to_numpy()
        part_offsets = np.append(
            offsets[:-1][flag_changes(self._table["part"].to_numpy())], len(data)
        )
        suffixes = build_suffix_arrays(data, part_offsets)
        for rule_index, rule in enumerate(rules):
            positions = suffixes[
                coverage_mask(
                    len(data), offsets[:-1], offsets[:-1] + self._string_counts(rule)
                )[suffixes]
            ]
            group_starts, sizes = runs_from_flags(
                self._differs(positions, rule.length)
                | flag_changes(find_item_indices(part_offsets, positions))
            )
            segment_indices = find_item_indices(offsets, positions)
            address_bounds = [
                self._table[f"address_{agg}"].to_numpy()[segment_indices]
                + positions
                - offsets[segment_indices]
                for agg in _MIN_MAX_AGGS
            ]
            origin_bounds = [
                self._table[f"origin_{agg}"].to_numpy()[segment_indices]
                for agg in _MIN_MAX_AGGS
            ]
            min_sources, max_sources = origin_bounds if rule.across else address_bounds
            sources = np.minimum.reduceat(min_sources, group_starts)
            sources[sources != np.maximum.reduceat(max_sources, group_starts)] = (
                _MULTIPLE_SOURCES
            )
            # For a salted anchor, treat every substring as a duplicate until its digest is found to have one source.
            is_duplicate = np.zeros(len(data), bool)
            is_duplicate[positions] = (sources == _MULTIPLE_SOURCES).repeat(
                sizes
            ) | is_salted[segment_indices]
            starts, ends = find_true_spans(is_duplicate, offsets)
            yield self._runs(rule_index, starts, ends - starts)

            needs_digest, buffer = is_salted[segment_indices[group_starts]], data.data
            digest_positions = positions[group_starts[needs_digest]].tolist()
            digests = pa.array(
                [
                    xxhash.xxh3_128_digest(buffer[pos : pos + rule.length])
                    for pos in digest_positions
                ],
                pa.binary(),
            )
            copy_counts = np.add.reduceat(
                self._copies[segment_indices].astype(np.int64), group_starts
            )
            addresses = address_bounds[0][group_starts] * (sources != _MULTIPLE_SOURCES)
            yield _build_matches_table(
                rule_index,
                digests,
                copy_counts[needs_digest],
                sources[needs_digest],
                addresses[needs_digest],
                0,
            )


def _build_matches_table(
    rule_index: int, digests: pa.Array, *numeric_columns: np.ndarray | int
) -> pa.Table:
    rule_indices, *columns = (
        np.broadcast_to(values, len(digests)).astype(np.int64)
        for values in (rule_index, *numeric_columns)
    )
    return pa.table(
        [rule_indices, digests, *columns],
        ["rule", "digest", "copies", "witness", "address", "windows"],
    )


def _duplicate_byte_mask(block: Block, matches: pa.Table, length: int) -> np.ndarray:
    """Flag the bytes covered by duplicate substrings. A match with no windows unflags the substring at its address."""
    starts = matches["address"].to_numpy() & 0xFFFFFFFF
    window_counts = matches["windows"].to_numpy()
    is_duplicate = coverage_mask(len(block.data), starts, starts + window_counts)
    is_duplicate[starts[window_counts == 0]] = False
    # If a substring appears in only one document, unflag all of its occurrences in that document.
    intra_doc_starts = starts[(window_counts == 0) & (matches["copies"].to_numpy() > 1)]
    buffer = block.data.data
    digests = {
        xxhash.xxh3_128_digest(buffer[pos : pos + length])
        for pos in intra_doc_starts.tolist()
    }
    doc_indices = np.unique(find_item_indices(block.offsets, intra_doc_starts))
    positions = concat_ranges(
        block.offsets[doc_indices], np.diff(block.offsets)[doc_indices]
    )
    for pos in positions[is_duplicate[positions]].tolist():
        is_duplicate[pos] = (
            xxhash.xxh3_128_digest(buffer[pos : pos + length]) not in digests
        )
    starts, ends = find_true_spans(is_duplicate, block.offsets)
    return coverage_mask(len(block.data), starts, ends + length - 1)


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
    part_segments: int = PART_SEGMENTS,
    passage_length: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once in the corpus.

    Returns one row per input row with `doc_id`, `n_bytes`, `n_removed`, the maximal `removed` spans (zero-based
    byte offsets, end exclusive) and the `kept` bytes, which are binary because removal may split a character. All
    occurrences are removed, including overlapping ones within a document. Duplicates are detected on the original
    input and never cross document boundaries.

    Quotations are often too short to be removed. If `passage_length` is set, `n_shared` and the `shared` spans
    report the bytes in substrings of that length that also occur in another row. They do not affect `kept`.

    Null text is treated as empty, and text shorter than `min_length` is unchanged. A very long text is searched in
    full by a single task. IDs are passed through, so they may be null or duplicated; a duplicate row counts as
    another occurrence of its text. Other columns are ignored, and empty input produces empty output. `block_bytes`
    and `part_segments` control task size and do not affect the result.
    """
    rules = [_DuplicateRule("removed", min_length, across=False)]
    schema = _RESULT_SCHEMA
    if passage_length is not None:
        rules.append(_DuplicateRule("shared", passage_length, across=True))
        schema += f", n_shared long, shared {_SPANS_TYPE}"
    if any(rule.length < 16 for rule in rules):
        raise ValueError("a repeat must be at least 16 bytes long")
    corpus = Corpus.of(docs, key, text, block_bytes)
    shard_count = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        corpus.byte_count // _TEXT_BYTES_PER_SHARD,
    )
    matcher = _WindowMatcher(rules, part_segments, shard_count)
    # 32-bit keys are enough: a hash collision between anchors only shuffles a few extra segments.
    bytes_per_anchor = max(1, matcher.grams_per_probe // 2)
    segments_df = corpus.tally(
        matcher.mark,
        [SUM],
        matcher.segments,
        _PACKED_SEGMENTS_SCHEMA,
        bytes_per_anchor,
        np.uint32,
    )
    by_shard = segments_df.repartitionById(shard_count, "shard").groupBy("shard")
    matches_df = by_shard.applyInArrow(
        lambda shard: matcher.find_repeats(shard), _MATCHES_SCHEMA
    )
    # Runs have a null digest, so group them by address to keep them separate.
    merged_df = matches_df.groupBy(
        "rule", "digest", F.when(F.isnull("digest"), F.col("address"))
    ).agg(
        F.sum("copies").alias("copies"),
        F.min("address").alias("address"),
        F.min("windows").alias("windows"),
        F.expr(
            f"min(witness) = max(witness) AND min(witness) != {_MULTIPLE_SOURCES} AS stands"
        ),
    )
    resolved_df = merged_df.where("stands").select(
        "rule", "copies", "address", "windows"
    )
    return corpus.receive(
        resolved_df.withColumn("block", F.shiftright("address", 32).cast("int")),
        matcher.cut,
        schema,
    )
