"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Internal and output column names used by the operators, which may collide with input columns.
CONFLICTING_COLUMNS = (
    "block bucket node cell shard row score quality pii probability selected sequence_id offset length piece "
    "tokens level0 id label component_id rate p _"
).split()

_STOP_WORDS = ["the", "of", "and", "to", "in"]


def make_text(seed: int, count: int) -> str:
    """Generate `count` words that pass the quality rules and share no passage with text from another seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(3, 9)))
        for _ in range(count)
    ]
    return " ".join(
        rng.choice(_STOP_WORDS) if position % 5 == 1 else word
        for position, word in enumerate(words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{n}x{len(positions)}" if n in positions else word
        for n, word in enumerate(text.split())
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, null and duplicate ids, duplicate rows and unusual whitespace."""
    base_text = make_text(1, 120)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, base_text),
        (5, base_text),
        (6, base_text.upper()),
        (7, base_text.replace(" ", "\n\t ", 30)),
        (8, replace_words(base_text, 60)),
        (8, make_text(2, 80)),
        (None, make_text(3, 90)),
        (None, base_text),
        (-9, make_text(3, 90) + " 😀\u00a0\u2003\x00\x1c end"),
        (2**62, make_text(4, 30_000)),
        (11, "again " * 3000),
        (12, "x" * 20_000),
    ]


def documents(spark: SparkSession, rows, clashing: bool = True) -> DataFrame:
    """Build a `documents` DataFrame from (`doc_id`, `text`) rows, with some null languages and sources.

    If `clashing` is true, add columns whose names conflict with those used by the operators.
    """
    rows_with_metadata = [
        (
            doc_id,
            text,
            ["en", "de", None][n % 3],
            ["web", "web", "books", None][n % 4],
            text and len(text) or None,
        )
        for n, (doc_id, text) in enumerate(rows)
    ]
    docs = make_df(spark, rows_with_metadata, DOCUMENTS_SCHEMA)
    return docs.selectExpr(
        "*",
        *(f"'kept' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"] if clashing),
    )
