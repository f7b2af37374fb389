"""Rule-based quality filtering: threshold rules compiled into a single projection without UDFs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancyflow.functions.evaluation import with_pushdown_barrier, let
from vacancyflow.llm.columns import WORD_PATTERN, null_to_empty, split_words

SYMBOLS = "[#*$%&|<>]"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on are this from at or have not "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les en un du une que est pour qui dans par pas au sur avec "
    "el y los del se las por con no una su para es al lo"
).split()
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on the signal `count`, or on its ratio to the signal `per`."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def broken(self, signals: Column) -> Column:
        """Return whether a document violates this rule. A ratio with a zero denominator passes."""
        value = (
            signals[self.count]
            if self.per is None
            else F.try_divide(signals[self.count], signals[self.per])
        )
        below_min = F.lit(False) if self.least is None else value < self.least
        above_max = F.lit(False) if self.most is None else value > self.most
        return F.coalesce(below_min | above_max, F.lit(False))


# Baseline rules for any corpus: reject very short and highly repetitive texts.
BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", most=0.5),
)

RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("few_stop_words", "n_stop_words", "n_covered_words", least=0.02),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("trailing_off_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose key occurs more than once. Sorting must make equal keys adjacent."""

    def keep_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda x, i: (key(x) == key(F.get(sorted_items, i - 1)))
            | (key(x) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), keep_duplicates)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Trigrams are first sorted as packed integers, with a hash in the upper 32 bits and the position in the lower.
    Only candidates with matching hashes are then compared word by word.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(3)]

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(tokens) - 3)
    packed_hashes = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*trigram_at(start)), 32) + start
    )
    candidates = _filter_duplicates_by_key(
        packed_hashes, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _filter_duplicates_by_key(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram["words"]
    )
    covered_positions = F.flatten(
        F.transform(duplicates["start"], lambda start: F.sequence(start, start + 2))
    )
    return F.when(
        F.size(tokens) > 3, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)


def _is_in_other_script(text: Column, stop_words: Sequence[str]) -> Column:
    """Return whether most of the letters are neither ASCII nor found in a stop word."""
    known_letters = "A-Za-z" + "".join(
        sorted(filter(str.isalpha, set("".join(stop_words))))
    )
    n_other_letters = F.regexp_count(
        F.lower(text), F.lit(rf"[^\x00-\x7F{known_letters}\P{{L}}]")
    )
    # Non-ASCII letters take at least two bytes each, so the length check short-circuits the regexes for most texts.
    return (F.octet_length(text) > 1.25 * F.length(text)) & (
        2 * n_other_letters > F.regexp_count(text, F.lit(r"\p{L}"))
    )


def compute_text_signals(
    text: Column,
    stop_words: Sequence[str] = STOP_WORDS,
    is_unsupported_lang: Column | bool = False,
) -> Column:
    """Return a struct of the counts used by the rules. Lines are split at \\n and count only if they contain a word.

    `n_covered_words` counts the words subject to the stop word check: 0 if `is_unsupported_lang` or in another script.
    """

    def build_signals(tokens: Column, lines: Column) -> Column:
        signals = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_stop_words": F.size(
                F.filter(tokens, lambda word: F.lower(word).isin(*stop_words))
            ),
            "n_covered_words": F.when(
                _is_in_other_script(text, stop_words) | is_unsupported_lang, 0
            ).otherwise(F.size(tokens)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin(*"-*•‣◦")
                )
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda tokens: let(
            lines_with_words, lambda lines: build_signals(tokens, lines)
        ),
    )


def evaluate_rules(
    text: Column,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    is_unsupported_lang: Column | bool = False,
) -> Column:
    """Return a struct of the text's `signals` and the names of the rules it violates (`broken`)."""

    def apply_rules(signals: Column) -> Column:
        violations = F.array(
            *(F.when(rule.broken(signals), rule.name) for rule in rules)
        ).cast("array<string>")
        return F.struct(
            signals.alias("signals"), F.array_compact(violations).alias("broken")
        )

    return let(
        compute_text_signals(null_to_empty(text), stop_words, is_unsupported_lang),
        apply_rules,
    )


def _build_quality_column(
    docs: DataFrame, rules: Sequence[QualityRule], stop_words: Sequence[str], text: str
) -> Column:
    is_unsupported_lang = F.lit(False)
    if "lang" in docs.columns and stop_words is STOP_WORDS:
        language = F.regexp_extract(
            F.lower(null_to_empty(F.col("lang").cast("string"))), "^[a-z]*", 0
        )
        is_unsupported_lang = ~language.isin("", "und", *STOP_WORD_LANGUAGES)
    return evaluate_rules(F.col(text), rules, stop_words, is_unsupported_lang)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add a `quality` column with the result of `evaluate_rules` on each document's full text.

    Rows are evaluated independently, so duplicates get equal results. Empty input gives empty output. Null text is
    treated as empty and fails as too short. Other columns pass through, but an existing `quality` is overwritten.

    With the default stop words, the stop word rule skips texts in another script or whose `lang` is not in
    `STOP_WORD_LANGUAGES`. Pass `stop_words` to apply that rule to other languages.
    """
    return docs.withColumn(
        "quality",
        with_pushdown_barrier(_build_quality_column(docs, rules, stop_words, text)),
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Return the rows that pass every rule, with all columns unchanged; see `assess_quality`."""
    return docs.where(
        F.size(_build_quality_column(docs, rules, stop_words, text)["broken"]) == 0
    )
