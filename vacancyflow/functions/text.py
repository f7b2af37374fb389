"""Parse and normalize IDs, experience labels, titles and skill mentions."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases used in the job board's experience labels.
NO_EXPERIENCE = "Нет опыта"
FROM_WORD = "От"
TO_WORD = "до"
MORE_THAN_WORD = "Более"

# The crawler's search keywords, in lowercase.
SKILLS = (
    "python",
    "java",
    "sql",
    "scala",
    "rust",
    "data engineer",
    "data scientist",
    "frontend",
    "backend",
    "r",
    "c",
    "c++",
    "c#",
    "kotlin",
    "android developer",
    "ios developer",
)

_WORD_CHARACTERS = r"\p{L}\p{Nd}+#"
# Java regex lookbehind steps by whole code points only if the pattern itself contains a non-BMP character.
_ASTRAL_LETTER = "\N{MATHEMATICAL BOLD CAPITAL A}"


def all_non_empty(*fields: str) -> Column:
    """Check that all the named string fields are non-null and non-empty."""
    return F.expr(" AND ".join(f"{field} != ''" for field in fields))


def vacancy_id(text: Column) -> Column:
    """Parse an ID as a 64-bit integer, returning null if invalid."""
    return F.when(text.rlike(r"^ *[+-]?\d+ *\z"), text.try_cast("bigint"))


def extract_first_number(label: Column | str) -> Column:
    """Return the first sequence of digits verbatim, or an empty string if there is none."""
    return F.regexp_extract(label, "[0-9]+", 0)


def experience_years(label: Column) -> Column:
    """Return the minimum years of experience as a string, or null for an unrecognized label."""
    has_lower_bound = (
        label.contains(FROM_WORD) & label.contains(TO_WORD)
    ) | label.contains(MORE_THAN_WORD)
    return F.when(label == NO_EXPERIENCE, "0").when(
        has_lower_bound, extract_first_number(label)
    )


def _normalize_nfkc(text: Column | str) -> Column:
    # Spark has no Unicode normalization. Lambdas are pickled by value, so executors need not import this package.
    return F.pandas_udf(lambda series: series.str.normalize("NFKC"), "string")(text)


def normalized_title(title: Column | str) -> Column:
    """Normalize a title's case, Unicode form, ё spelling and whitespace, and remove parenthesized text.

    Uses a pandas UDF, so apply it after grouping rows by title.
    """
    normalized = F.translate(F.lower(_normalize_nfkc(title)), "ё", "е")
    return F.trim(F.regexp_replace(normalized, r"(?:\([^)]*+\)|[ \t\r\n])++", " "))


def normalize_search_text(text: Column | str) -> Column:
    """Strip search highlight tags and lowercase the text."""
    return F.lower(F.regexp_replace(text, "</?hl>", ""))


def split_words(text: Column | str) -> Column:
    """Tokenize text into an ordered array of words, empty for null input. `c++` and `c#` count as words."""
    words = F.regexp_extract_all(
        normalize_search_text(text), F.lit(f"[{_WORD_CHARACTERS}]+"), 0
    )
    return F.coalesce(words, F.array())


def skill_mask(text: Column | str) -> Column:
    """Return a bitmask of the skills mentioned as whole words, where bit i represents `SKILLS[i]`."""
    skills_pattern = "|".join(re.escape(skill) for skill in SKILLS)
    # The leading lookahead cheaply rules out most positions.
    pattern = f"(?=[a-z])(?<![{_WORD_CHARACTERS}{_ASTRAL_LETTER}])({skills_pattern})(?![{_WORD_CHARACTERS}])"
    skill_bits = F.expr(
        "map({})".format(
            ", ".join(f"'{skill}', {1 << i}" for i, skill in enumerate(SKILLS))
        )
    )
    matches = F.regexp_extract_all(normalize_search_text(text), F.lit(pattern), 1)
    return F.coalesce(
        F.aggregate(
            matches, F.lit(0), lambda mask, skill: mask.bitwiseOR(skill_bits[skill])
        ),
        F.lit(0),
    )


def decode_skill_mask(mask: Column | str) -> Column:
    """Decode a bitmask into an array of skill names."""
    return F.filter(F.lit(list(SKILLS)), lambda _, i: F.getbit(mask, i) == 1)
