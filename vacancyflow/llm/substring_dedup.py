"""Substring deduplication: remove passages found in an earlier document, using Rabin-Karp hashes of word windows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vacancyflow.llm.arrays import (
    coverage_mask,
    find_item_indices,
    concat_ranges,
    find_true_spans,
)
from vacancyflow.llm.blocks import (
    BLOCK_BYTES,
    MAX_ID,
    MIN,
    Block,
    Corpus,
    FingerprintOccurrences,
    group_spans_by_document,
)
from vacancyflow.llm.words import Words

WINDOW_WORDS = 13

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text binary"
_BYTES_PER_WORD = 6


def _remove_flagged_words(
    block: Block, words: Words, word_mask: np.ndarray
) -> pa.Table:
    """Merge the flagged words into maximal spans and remove each span along with its trailing whitespace."""
    span_starts, span_ends = find_true_spans(word_mask, words.offsets)
    text_ends = block.offsets[find_item_indices(words.offsets, span_starts) + 1]
    next_word_starts = np.append(words.starts, len(block.data))[span_ends]
    byte_mask = coverage_mask(
        len(block.data),
        words.starts[span_starts],
        np.minimum(next_word_starts, text_ends),
    )
    return pa.table(
        {
            "doc_id": block.ids,
            "n_words": words.counts,
            "n_removed": np.diff(
                np.searchsorted(np.flatnonzero(word_mask), words.offsets)
            ),
            "removed": group_spans_by_document(span_starts, span_ends, words.offsets),
            "text": block.without(byte_mask),
        }
    )


def remove_repeated_windows(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller id.

    Returns, for every input row, `doc_id`, `n_words`, `n_removed`, the maximal `removed` spans (zero-based word
    offsets, end exclusive) and the remaining `text` with its original whitespace. Windows are matched against the
    input text. The document with the smallest id keeps all of its occurrences of a passage.

    Null text is treated as empty, and text shorter than the window is unchanged. Rows with equal ids, including
    duplicate rows, are not deduplicated against each other, and a null id sorts last. Other columns are ignored,
    and empty input gives empty output. A very long text is processed in full by a single task.

    Windows are identified by a 64-bit hash within a bucket chosen by a second hash. Expect about one hash
    collision in 10^13 windows.
    """

    def fingerprint_windows(
        block: Block,
    ) -> tuple[FingerprintOccurrences, tuple[Words, np.ndarray, np.ndarray]]:
        words = Words.of(block.data, block.offsets)
        window_counts = np.maximum(words.counts - window + 1, 0)
        window_starts = concat_ranges(words.offsets[:-1], window_counts)
        doc_ids = block.ids.fill_null(MAX_ID).to_numpy().repeat(window_counts)
        return FingerprintOccurrences(
            *words.sequence_hashes(window_starts, window), [doc_ids]
        ), (words, window_starts, doc_ids)

    def deduplicate_block(
        block: Block,
        context: tuple[Words, np.ndarray, np.ndarray],
        min_doc_ids: np.ndarray,
    ) -> pa.Table:
        words, window_starts, doc_ids = context
        duplicate_starts = window_starts[min_doc_ids[:, 0] < doc_ids]
        return _remove_flagged_words(
            block,
            words,
            coverage_mask(
                len(words.starts), duplicate_starts, duplicate_starts + window
            ),
        )

    result = Corpus.of(docs, key, text, block_bytes).tally(
        fingerprint_windows, [MIN], deduplicate_block, _RESULT_SCHEMA, _BYTES_PER_WORD
    )
    return result.withColumn("text", result["text"].cast("string"))
