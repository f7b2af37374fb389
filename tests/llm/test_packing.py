import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.builders import make_df, collect_sorted
from tests.llm.samples import documents, make_edge_case_documents
from vacancyflow.llm.arrays import unpack_binary
from vacancyflow.llm.packing import assemble_sequences, pack_pieces, pack_sum_of_squares
from vacancyflow.llm.tokens import DEFAULT_TOKENIZER, Encoder, tokenize


def read_tokenizer_definition(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def assert_same_token_ids(texts: list[str], name: str = DEFAULT_TOKENIZER) -> None:
    ids, offsets = Encoder(read_tokenizer_definition(name)).encode(
        *unpack_binary(pa.array(texts))
    )
    expected = Tokenizer.from_str(read_tokenizer_definition(name)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_encoder_matches_reference_tokenizer():
    rng = random.Random(1)
    fragments = [*"  \n\t\u00a0\u0085\u2003'aé7!語", "  ", "'s", "Th", "<|endoftext|>"]
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    assert_same_token_ids(
        ["", " ", "x" * 5000]
        + ["".join(rng.choices(fragments, k=n % 30)) for n in range(3000)]
    )
    assert_same_token_ids(
        [
            f"a{chr(code)}b 1{chr(code)} {chr(code)}  !{chr(code)}"
            for code in range(0x900)
        ]
    )
    assert_same_token_ids(
        [tokenizer.decode([token_id]) for token_id in range(tokenizer.get_vocab_size())]
    )


def test_encoder_falls_back_to_full_text_for_other_tokenizer_types():
    assert_same_token_ids(["Two  Words", "", "é \n x"], "word_bpe_49k.json")


def test_each_bin_assignment_minimizes_sum_of_squares():
    rng, capacity = random.Random(4), 20
    lengths = [rng.randint(1, capacity) for _ in range(400)]
    gaps: dict[int, int] = {}

    def sum_of_squares(updates: dict[int, int]) -> int:
        return sum(
            count**2 for gap, count in Counter((gaps | updates).values()).items() if gap
        )

    for length, assigned_bin, offset in zip(
        lengths, *pack_sum_of_squares(lengths, capacity)
    ):
        costs = {
            bin_id: sum_of_squares({bin_id: gap - length})
            for bin_id, gap in gaps.items()
            if gap >= length
        }
        assert (
            costs[assigned_bin] == min(costs.values())
            if costs
            else assigned_bin not in gaps
        )
        assert offset == capacity - gaps.get(assigned_bin, capacity)
        gaps[assigned_bin] = capacity - offset - length


def test_sequences_contain_each_token_once_for_edge_cases(spark):
    rows = make_edge_case_documents()
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    pieces = tokenize(documents(spark, rows), limit=256).selectExpr(
        "*", "7 AS shard", "8 AS opener", "9 AS offset"
    )
    sequences = assemble_sequences(pack_pieces(pieces, 256, shard_pieces=6)).collect()
    actual = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == sequence.length <= 256
        parts = np.split(ids, [document.offset for document in sequence.documents[1:]])
        actual.update(
            (document.doc_id, *part.tolist())
            for document, part in zip(sequence.documents, parts)
        )
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, *ids[max(0, end - 256) : end]) for end in range(len(ids), 0, -256)
        )
    assert actual == expected


def test_document_at_token_limit_is_not_split(spark):
    pieces = tokenize(documents(spark, [(1, " a" * 7), (2, " a" * 8)]), limit=8)
    assert collect_sorted(pieces, "doc_id", "piece", "start", "length") == [
        (1, 0, 0, 8),
        (2, 0, 0, 1),
        (2, 1, 1, 8),
    ]


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_pieces(tokenize(documents(spark, []))).isEmpty()
    with pytest.raises(Exception, match="1 to 8 tokens"):
        pack_pieces(
            make_df(spark, [(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )
