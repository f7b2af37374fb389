"""Tokenize documents and split their token IDs into pieces that fit a training sequence."""

import copy
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vacancyflow.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    release_memory,
    split_batches,
    unpack_binary,
)

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches a space and a visible ASCII character, followed only by valid one- or two-byte UTF-8 characters.
_JOINABLE_WORD_PATTERN = r"^ [!-~](?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF])*$"
_BATCH_BYTES = 8 * 1024 * 1024
_MAX_PLAIN_WORD_LENGTH = 200


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Return the merge ranks of a plain byte-level BPE whose IDs follow merge order, or None for other tokenizers."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and not any(
            t["lstrip"] or t["rstrip"] or " " in t["content"]
            for t in config["added_tokens"]
        )
    )
    if not is_plain_bpe:
        return None
    merged_tokens = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    token_ids = [model["vocab"][token] for token in merged_tokens]
    if token_ids != sorted(set(token_ids)):
        return None
    # Printable bytes map to themselves; the rest map to consecutive code points starting at U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    return {
        bytes(char_to_byte[char] for char in token): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }


class Encoder:
    """Faster encoder that produces the same token IDs as `tokenizers` with `add_special_tokens=False`.

    A byte-level BPE never merges across the space before a word, so each distinct word in a batch is encoded once.
    Words in common scripts are encoded by tiktoken with the same vocabulary, which is several times faster.
    Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._ranks = _extract_merge_ranks(config)
        self._added = [token["content"] for token in config["added_tokens"]]
        # The two libraries may use different Unicode versions, but these agree on characters of up to two bytes.
        self._unusual = re.compile(
            b"|".join(
                [rb"[\xE0-\xFF]", *(re.escape(token.encode()) for token in self._added)]
            )
        )

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _quick(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return np.bincount(
            list(self._ranks.values()), list(map(len, self._ranks))
        ).astype(np.int64)

    def _ids(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if (
            self._ranks is None
            or len(word) > _MAX_PLAIN_WORD_LENGTH
            or self._unusual.search(word)
        ):
            return array(
                "I", self._general.encode(text, add_special_tokens=False).ids
            ).tobytes()
        return array("I", self._quick.encode_ordinary(text)).tobytes()

    def _joinable(self, words: pa.Array) -> np.ndarray:
        """Flag the words that can be concatenated for tiktoken because no token would span a word boundary."""
        is_joinable = pc.and_(
            pc.match_substring_regex(words, _JOINABLE_WORD_PATTERN),
            pc.less_equal(pc.binary_length(words), _MAX_PLAIN_WORD_LENGTH),
        )
        for token in self._added:
            is_joinable = pc.and_not(is_joinable, pc.match_substring(words, token))
        return is_joinable.to_numpy(zero_copy_only=False) & (self._ranks is not None)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs as bytes. Most words are encoded in one call, then split using token lengths."""
        is_joinable = self._joinable(words)
        encoded = [
            pa.array(
                map(self._ids, words.filter(~is_joinable).to_pylist()),
                pa.large_binary(),
            )
        ]
        if is_joinable.any():
            data, offsets = unpack_binary(words.filter(is_joinable))
            token_ids = self._quick.encode_to_numpy(data.tobytes().decode())
            token_offsets = np.searchsorted(
                lengths_to_offsets(self._token_lengths[token_ids]), offsets
            )
            encoded.append(
                pack_binary(token_ids, token_offsets).cast(pa.large_binary())
            )
        return pa.concat_arrays(encoded).take(
            is_joinable.argsort(kind="stable").argsort()
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the UTF-8 texts at `offsets` in `data`, returning concatenated token IDs and per-text offsets."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._ranks is not None:
            is_visible = data - np.uint8(0x21) < 0x5E
            is_boundary[1:-2] = (data[1:-1] == 0x20) & (
                is_visible[:-2] | is_visible[2:]
            )
        is_boundary[offsets] = True
        word_offsets = is_boundary.nonzero()[0]
        words = pack_binary(data, word_offsets).dictionary_encode()
        id_bytes, id_offsets = unpack_binary(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(np.uint32),
            id_offsets[np.searchsorted(word_offsets, offsets)] // 4,
        )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, limit: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // limit)
    doc_indices = np.arange(len(doc_lengths)).repeat(piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * limit
    )
    starts = np.maximum(ends - limit, 0)
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "ids": pack_binary(
            token_ids.astype("<u4", copy=False),
            np.append(offsets[doc_indices] + starts, len(token_ids)),
        ),
    }
    return pa.record_batch(columns)


def tokenize(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    limit: int = SEQUENCE_TOKENS,
    eos_token_id: int = END_OF_DOCUMENT,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split into `PIECES_SCHEMA` rows of at most `limit` tokens.

    Only documents over the limit are split, and only their first piece may be short. `start` is the piece's token
    offset in the document, and `ids` holds little-endian 32-bit integers. The tokenizer file is read on the driver
    and defaults to `DEFAULT_TOKENIZER` in the directory set by the `TOKENIZER_DIR` environment variable. As in
    `tokenizers`, a special token that appears literally in the text is encoded as that token.

    Null or empty text produces one piece containing only `eos_token_id`. Document IDs are passed through, so they
    may be null or duplicated, and duplicate rows produce duplicate pieces. Other columns are ignored, and empty
    input produces empty output.
    """
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    encoder = Encoder(path.read_text(encoding="utf-8"))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Use a task-local copy so that its cached tokenizers are freed when the task ends.
        task_encoder = copy.copy(encoder)
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            token_ids, offsets = task_encoder.encode(*unpack_binary(batch["text"]))
            ids_with_eos = np.insert(token_ids, offsets[1:], eos_token_id)
            yield _split_into_pieces(
                batch["doc_id"], ids_with_eos, offsets + np.arange(len(offsets)), limit
            )
        del task_encoder
        release_memory()

    return docs.select(
        F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")
    ).mapInArrow(tokenize_partition, PIECES_SCHEMA)
