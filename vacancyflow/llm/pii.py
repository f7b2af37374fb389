"""PII detection and masking using only native Spark expressions.

A regular expression finds candidate spans, a validator such as a checksum filters them, and nearby keywords
raise or lower each span's score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancyflow.functions.evaluation import with_pushdown_barrier, let
from vacancyflow.llm.columns import null_to_empty, prefix_scan

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
THRESHOLD = 0.5

# Keywords suggesting that a nearby number is not personal data.
NON_PII_KEYWORDS = (
    "version",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
    "build",
)

_SPANS_TYPE = (
    "array<struct<start: bigint, rank: int, end: bigint, kind: string, score: double>>"
)


def _extract_digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _split_chars(text: Column) -> Column:
    return F.split(text, "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(_split_chars(F.reverse(digits)), weight_digit)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an uppercase IBAN without spaces has valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        with_letter = remainder * 100 + code - ord("A") + 10
        return (
            F.when(code >= ord("A"), with_letter).otherwise(
                remainder * 10 + code - ord("0")
            )
            % 97
        )

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(_split_chars(rotated), F.lit(0), update_remainder) == 1


def _is_valid_card(found: Column) -> Column:
    return let(
        _extract_digits(found),
        lambda digits: F.length(digits).between(14, 19) & passes_luhn(digits),
    )


def _is_valid_ip(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_phone(found: Column) -> Column:
    return F.length(_extract_digits(found)).between(10, 15)


def _is_valid_iban(found: Column) -> Column:
    compact = F.replace(found, F.lit(" "))
    return let(
        compact, lambda iban: F.length(iban).between(15, 34) & passes_mod_97(iban)
    )


def _is_valid_ssn(found: Column) -> Column:
    return ~found.rlike("^(000|666|9)|-00-|0000$")


def _looks_random(found: Column) -> Column:
    """Check for at least two letter/digit transitions, which distinguish generated keys from names and paths."""
    return F.regexp_count(found, F.lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")) >= 2


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of PII.

    Matches of `pattern` are leftmost and non-overlapping; a match rejected by `confirm` is not retried.
    The score starts at `prior`. It is raised near a keyword in `cues`, or else lowered near a non-PII keyword.
    Only texts containing `trigger` are searched, or texts containing a digit if no trigger is set.
    """

    kind: str
    pattern: str
    prior: float
    cues: tuple[str, ...]
    confirm: Callable[[Column], Column] = F.isnotnull
    trigger: str | None = None


_CARD_KEYWORDS = ("card", "visa", "karte", "carte", "tarjeta")
_PHONE_KEYWORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# Common formats of a single number, used to find its end when another number follows.
_SINGLE_CARD_PATTERN = r"(?:[0-9]{15,16}|[3-6][0-9]{3}(?:[ -][0-9]{4}){3}|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5})"
_SINGLE_PHONE_PATTERN = r"\+(?:[0-9]{10,15}|[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-][0-9]{4})"

# Country codes by IBAN length (ISO 13616), used to find the end of an IBAN when a word follows.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_NATIONAL_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
)
_GENERIC_IBAN_PATTERN = (
    "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
)

# These four priors keep a validated span above the default threshold in any context. Possessive quantifiers
# and lookbehinds do not change the matches, but keep matching linear and avoid stack overflows on long runs.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact", "courriel", "correo"),
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.85,
        ("ip", "address", "host", "client"),
        _is_valid_ip,
    ),
    Recognizer(
        "card", r"[0-9](?:[\x20-]?[0-9])++", 0.85, _CARD_KEYWORDS, _is_valid_card
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.85,
        _PHONE_KEYWORDS,
        _is_valid_phone,
        trigger="+",
    ),
)

# The base patterns match adjacent numbers as one, which then fails validation. The next two recognizers extract
# the card or phone number from such a run. Their matches and IBANs are accepted unless the context lowers their
# score; the last three recognizers require a context keyword.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "adjoined_card",
        rf"(?<![0-9])(?:(?<=[0-9][ -]){_SINGLE_CARD_PATTERN}(?![0-9])|{_SINGLE_CARD_PATTERN}(?=[ -][0-9]))",
        0.7,
        _CARD_KEYWORDS,
        _is_valid_card,
    ),
    Recognizer(
        "adjoined_phone",
        rf"{_SINGLE_PHONE_PATTERN}(?=[\x20().-](?:[\x20().-]*+[0-9]){{4}})",
        0.7,
        _PHONE_KEYWORDS,
        _is_valid_phone,
        trigger="+",
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9]{{2}})\b(?:{_NATIONAL_IBAN_PATTERN}|{_GENERIC_IBAN_PATTERN})\b",
        0.7,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        _is_valid_iban,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        ("ssn", "social security"),
        _is_valid_ssn,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        0.3,
        _PHONE_KEYWORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{20,}+={0,2}",
        0.3,
        (
            "token",
            "secret",
            "key",
            "apikey",
            "bearer",
            "password",
            "passwd",
            "passwort",
            "contraseña",
        ),
        _looks_random,
    ),
)


def _contains_keyword(context: Column, keywords: Sequence[str]) -> Column:
    words = F.split(F.lower(context), r"[^\p{L}]+")
    padded = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    return let(
        padded,
        lambda text: F.exists(
            F.lit([f" {keyword} " for keyword in keywords]),
            lambda keyword: text.contains(keyword),
        ),
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    window_size = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(" ", F.right(before, window_size), F.left(after, window_size))
    return (
        F.when(
            _contains_keyword(context, recognizer.cues),
            round(min(1.0, recognizer.prior + CONTEXT_WEIGHT), 6),
        )
        .when(
            _contains_keyword(context, NON_PII_KEYWORDS),
            round(max(0.0, recognizer.prior - CONTEXT_WEIGHT), 6),
        )
        .otherwise(recognizer.prior)
    )


def _find_validated_spans(
    text: Column, has_digit: Column, recognizer: Recognizer, rank: int
) -> Column:
    """Return validated spans. Spark exposes no match offsets, so they are prefix sums of match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            def build_span(found: Column, i: Column) -> Column:
                score = _score_match(recognizer, gaps[i], gaps[i + 1])
                fields = F.struct(
                    ends[i] - F.length(found),
                    F.lit(rank),
                    ends[i],
                    F.lit(recognizer.kind),
                    score,
                )
                return F.when(recognizer.confirm(found), fields)

            return F.array_compact(F.transform(matches, build_span).cast(_SPANS_TYPE))

        return let(
            prefix_scan(
                F.transform(
                    matches, lambda found, i: F.length(gaps[i]) + F.length(found)
                ),
                add,
            ),
            build_spans,
        )

    def convert_to_spans(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(
                F.split(text, recognizer.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    should_search = (
        text.contains(recognizer.trigger) if recognizer.trigger else has_digit
    )
    spans = F.when(
        should_search,
        let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), convert_to_spans),
    )
    return F.coalesce(spans, F.array().cast(_SPANS_TYPE))


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> Column:
    """Return spans (`kind`, `start`, `end`, `score`) scoring at least `threshold`, sorted by start, then recognizer.

    Offsets are zero-based code point positions and `end` is exclusive. Spans of different kinds may overlap.
    """
    text = null_to_empty(text)

    def find_candidates(has_digit: Column) -> Column:
        return F.concat(
            *(
                _find_validated_spans(text, has_digit, recognizer, rank)
                for rank, recognizer in enumerate(recognizers)
            )
        )

    accepted = F.filter(
        F.sort_array(let(text.rlike("[0-9]"), find_candidates)),
        lambda span: span["score"] >= threshold,
    )
    fields = ("kind", "start", "end", "score")
    return F.transform(
        accepted, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with its kind, e.g. `[EMAIL]`. Overlapping spans share the first span's mask."""

    def build_masked_text(
        found: Column, characters: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(characters, (start + 1).cast("int"), (end - start).cast("int")),
                "",
            )

        def build_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), mask),
            )

        tail = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(found, build_segment), ""), tail)

    def apply_masks(found: Column) -> Column:
        max_ends = prefix_scan(found["end"], F.greatest)
        masked_text = let(
            _split_chars(text),
            lambda characters: let(
                max_ends, lambda ends: build_masked_text(found, characters, ends)
            ),
        )
        return F.when(F.size(found) > 0, masked_text).otherwise(text)

    return let(spans, apply_masks)


def detect_pii(
    docs_df: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add a `pii` column containing the result of `find_pii_spans` on each document's full text.

    Rows are processed independently: duplicates get identical results and empty input produces empty output. Null
    or empty text has no spans. An existing `pii` column is overwritten and other columns are preserved.
    """
    return docs_df.withColumn(
        "pii",
        with_pushdown_barrier(find_pii_spans(F.col(text), recognizers, threshold)),
    )


def mask_pii(
    docs_df: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Mask PII in each row's text with `mask_spans`. Null text stays null and other columns are unchanged."""
    return docs_df.withColumn(
        text,
        mask_spans(F.col(text), find_pii_spans(F.col(text), recognizers, threshold)),
    )
