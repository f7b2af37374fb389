"""Brute-force reference implementations used to verify the operators."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWERCASE_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def sliding_windows(items, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(d) * (1 + i % 2), 10))
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda s: all(float(octet) <= 255 for octet in s.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda s: 14 <= len(_extract_digits(s)) <= 19
        and _is_luhn_valid(_extract_digits(s)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda s: 10 <= len(_extract_digits(s)) <= 15,
    ),
}


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def find_embedded_card_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the spans of card numbers written without separators inside a sequence of several numbers."""
    runs = re.finditer("[0-9]+(?:[ -][0-9]+)+", text or "")
    candidates = (
        (run.start(), match) for run in runs for match in re.finditer("[0-9]+", run[0])
    )
    return [
        ("adjoined_card", offset + match.start(), offset + match.end())
        for offset, match in candidates
        if len(match[0]) in (15, 16) and find_pii_spans(match[0])
    ]


def find_token_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the spans of secrets assigned to a `token` key."""
    return [
        ("secret", *match.span(1))
        for match in re.finditer(r'(?i)token\W+"(\w{20,})', text or "")
    ]


def compute_quality_signals(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(sliding_windows(tokens, 3))
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(sliding_windows(tokens, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_duplicate_ngrams(
    docs: list[tuple[int | None, str | None]], ngram_size: int
) -> list[list[str]]:
    """Return each document's words after removing n-grams that also occur in a document with a lower id."""
    tokenized_docs = [
        (np.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in docs
    ]
    min_id_by_ngram: dict[tuple, float] = {}
    for doc_id, tokens in tokenized_docs:
        for ngram in sliding_windows(tokens, ngram_size):
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    results = []
    for doc_id, tokens in tokenized_docs:
        removed_positions = {
            i + offset
            for i, ngram in enumerate(sliding_windows(tokens, ngram_size))
            if min_id_by_ngram[ngram] < doc_id
            for offset in range(ngram_size)
        }
        results.append(
            [word for i, word in enumerate(tokens) if i not in removed_positions]
        )
    return results


def remove_repeated_substrings(
    texts: list[str | None], length: int
) -> list[tuple[bytes, int]]:
    """Return each text's bytes with repeated substrings removed, along with the number of removed spans."""
    encoded = [(text or "").encode() for text in texts]

    def hash_substrings(data: bytes) -> list[bytes]:
        return [
            hashlib.md5(data[i : i + length]).digest()
            for i in range(len(data) - length + 1)
        ]

    counts = Counter(digest for data in encoded for digest in hash_substrings(data))
    results = []
    for data in encoded:
        removed_mask = np.zeros(len(data) + 1, bool)
        for i, digest in enumerate(hash_substrings(data)):
            if counts[digest] > 1:
                removed_mask[i : i + length] = True
        results.append(
            (
                np.frombuffer(data, np.uint8)[~removed_mask[:-1]].tobytes(),
                int((removed_mask[:-1] & ~removed_mask[1:]).sum()),
            )
        )
    return results


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return frozenset(sliding_windows(tokens, min(width, len(tokens))) if tokens else ())


def find_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_percent: int = 80
) -> dict[tuple[int, int], float]:
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: n / union_sizes[pair]
        for pair, n in overlaps.items()
        if 100 * n >= threshold_percent * union_sizes[pair]
    }


def find_connected_components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def nearest(
    vectors: dict[int, list[float]], query_id: int, count: int = 10
) -> list[tuple[float, int]]:
    candidate_ids = [vec_id for vec_id in vectors if vec_id != query_id]
    distances = np.linalg.norm(
        np.array([vectors[vec_id] for vec_id in candidate_ids])
        - np.array(vectors[query_id]),
        axis=1,
    )
    return sorted(zip(distances.tolist(), candidate_ids))[:count]


def group_conversations(turns: list[tuple]) -> dict[int, tuple]:
    """Group (conv_id, turn, role, text) rows into ordered (role, text) pairs per conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(row[2:] for row in sorted(rows))
        for conv_id, rows in conversations.items()
    }


def build_trie_nodes(paths: dict[int, tuple]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
            children[path[:depth]].update(path[depth : depth + 1])
    leaf_counts, words_saved = Counter(), Counter()
    for node, conv_ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            words_saved[node[:depth]] += (
                (len(conv_ids) - 1) * len(split_words(node[-1][1])) if node else 0
            )

    def build_node_row(node: tuple, conv_ids: list[int]) -> tuple:
        terminal_ids_hash = sha256(
            ",".join(
                str(conv_id) for conv_id in conv_ids if len(paths[conv_id]) == len(node)
            )
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        return (
            conv_ids[0],
            len(node),
            parent_id,
            len(conv_ids),
            len(children[node]),
            leaf_counts[node],
            words_saved[node],
            terminal_ids_hash,
        )

    return sorted(
        (build_node_row(node, conv_ids) for node, conv_ids in ids_by_prefix.items()),
        key=repr,
    )


def count_shared_bytes(texts: list[str | None], length: int) -> list[int]:
    """Count the bytes in each text covered by a `length`-byte substring that also occurs in another text."""
    encoded = [(text or "").encode() for text in texts]
    hashes_per_text = [
        [hash(data[i : i + length]) for i in range(len(data) - length + 1)]
        for data in encoded
    ]
    doc_frequency = Counter(
        substring_hash for hashes in hashes_per_text for substring_hash in set(hashes)
    )
    counts = []
    for data, hashes in zip(encoded, hashes_per_text):
        shared_mask = np.zeros(len(data), bool)
        for i, substring_hash in enumerate(hashes):
            if doc_frequency[substring_hash] > 1:
                shared_mask[i : i + length] = True
        counts.append(int(shared_mask.sum()))
    return counts
