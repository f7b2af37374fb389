"""Canonical JSON serialization using native Spark expressions.

Canonical JSON has no whitespace between tokens. Keys are sorted by code point, duplicate keys keep their last
value, and keys with null values are dropped. Arrays preserve their order and null elements. Strings are escaped
per RFC 8785, and numbers keep their exact value in the shortest plain decimal form.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancyflow.functions.evaluation import let

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Spark's JSON readers reject numbers with more digits than this.
MAX_DIGITS = 1000

# Each pattern has two capture groups: the text skipped since the last match, and the next token to rewrite.
NEXT_FLOAT_PATTERN = rf'\G((?:[^"0-9-]++|{JSON_STRING_PATTERN}|(?!-0)-?[0-9]++(?![.eE]))*+)(-?[0-9][0-9.eE+-]*+)'
_NEXT_ESCAPE_PATTERN = (
    r'(?i)\G((?:[^\\]++|\\["\\bfnrt])*+)(\\ud[89ab]..\\ud[c-f]..|\\u....|\\/)'
)
_NEXT_STRING_PATTERN = rf'\G([^"]*+)({JSON_STRING_PATTERN})'
_INNERMOST_CONTAINER_PATTERN = r"()([\[{][^\[\]{}]*+[\]}])"

# Matches null members with their commas, or captures the text between them in group 1.
_NULL_MEMBER_PATTERN = f"{JSON_STRING_PATTERN}:null"
_NULL_MEMBERS_PATTERN = (
    rf"(?<=\{{)(?:{_NULL_MEMBER_PATTERN},?)++|,{_NULL_MEMBER_PATTERN}"
    rf'|((?:{JSON_STRING_PATTERN}(?!:null)|[^",]++|,(?!{_NULL_MEMBER_PATTERN}))++)'
)
# Detects input that VARIANT would round, format or sort incorrectly: an exponent, too many digits for a decimal, an
# escaped control character or surrogate, or a key containing a non-BMP character.
_VARIANT_UNSUPPORTED_PATTERN = (
    r"[0-9](?:[eE][+-]?[0-9]++\s*+(?:[,\]}]|\z)|[0-9.]{37})|\\u(?:00[01]|[dD][89a-fA-F])"
    r'|[\x{10000}-\x{10FFFF}](?:[^"\\\x{10000}-\x{10FFFF}]|\\.)*+"\s*+:'
)

# Valid JSON never contains these raw control characters, so they are safe as placeholders and as a split delimiter.
_PUNCTUATION = "{}[],"
_STAND_INS = "\x01\x02\x03\x04\x05"
_CUT = "\x06"


def _replace_matches(
    text: Column, pattern: str, replace_fn: Callable[[Column], Column]
) -> Column:
    parts = F.split(F.regexp_replace(text, pattern, f"$1{_CUT}$2{_CUT}"), _CUT)
    return F.array_join(
        F.transform(
            parts, lambda part, i: F.when(i % 2 == 1, replace_fn(part)).otherwise(part)
        ),
        "",
    )


def plain_number(number: Column) -> Column:
    """Format a JSON number as its shortest exact plain decimal: 1.2E7 becomes 12000000, and -0.0 becomes 0.

    Uses string operations, so no precision is lost. Values needing more than `MAX_DIGITS` digits are written as
    significant digits plus an exponent. Values whose exponent has more than 30 digits are left unchanged.
    """
    mantissa = F.regexp_extract(number, "[0-9.]+", 0)
    exponent = F.coalesce(
        F.regexp_substr(number, F.lit("(?<=[eE]).+")), F.lit("0")
    ).try_cast("decimal(30, 0)")
    digits = F.regexp_replace(mantissa, r"^[0.]+|\.", "")
    # Position of the decimal point, counted from the first non-zero digit.
    decimal_point = (
        exponent + F.length(digits) - F.length(F.regexp_extract(mantissa, r"\.(.*)", 1))
    )

    def format_decimal(parts: Column) -> Column:
        significand = parts["digits"]
        point_pos = parts["point"].cast("int")
        length = F.length(parts["digits"])
        width = F.greatest(parts["point"], length - parts["point"] + 1)
        magnitude = (
            F.when(
                width > MAX_DIGITS,
                F.concat(
                    significand, F.lit("e"), (parts["point"] - length).cast("string")
                ),
            )
            .when(point_pos >= length, F.rpad(significand, point_pos, "0"))
            .when(
                point_pos > 0,
                F.overlay(significand, F.lit("."), point_pos + 1, F.lit(0)),
            )
            .otherwise(
                F.concat(F.lit("0."), F.lpad(significand, length - point_pos, "0"))
            )
        )
        signed = F.concat(F.when(number.startswith("-"), "-").otherwise(""), magnitude)
        return F.when(length == 0, "0").otherwise(F.coalesce(signed, number))

    return let(
        F.struct(
            F.rtrim(digits, F.lit("0")).alias("digits"), decimal_point.alias("point")
        ),
        format_decimal,
    )


def normalize_numbers(text: Column) -> Column:
    """Normalize every number in JSON text to its `plain_number` form."""
    return _replace_matches(text, NEXT_FLOAT_PATTERN, plain_number)


def normalize_escapes(text: Column) -> Column:
    """Keep only the JSON escapes that RFC 8785 requires. Unpaired surrogates have no other form and stay escaped."""

    def normalize_escape(escape: Column) -> Column:
        quoted = F.to_json(F.try_parse_json(F.concat(F.lit('"'), escape, F.lit('"'))))
        keep_escaped = escape.rlike(r"(?i)^\\u(?:d[89a-f]..|000[0-7bef]|001.)\z")
        return F.when(keep_escaped, F.lower(escape)).otherwise(
            F.regexp_replace(quoted, r'^"|"\z', "")
        )

    return _replace_matches(text, _NEXT_ESCAPE_PATTERN, normalize_escape)


def _mask_punctuation(text: Column) -> Column:
    return F.translate(text, _PUNCTUATION, _STAND_INS)


def _unmask_punctuation(text: Column) -> Column:
    return F.translate(text, _STAND_INS, _PUNCTUATION)


def _canonicalize_flat_object(flat_object: Column) -> Column:
    """Sort an object's members by key, keep the last value per key, then drop nulls.

    Punctuation inside strings and nested containers must already be masked.
    """

    def parse_member(member: Column, index: Column) -> Column:
        key = F.regexp_extract(member, JSON_STRING_PATTERN, 0)
        name = F.try_parse_json(_unmask_punctuation(key)).try_cast("string")
        return F.struct(
            name.alias("name"),
            key.alias("key"),
            index.alias("place"),
            member.alias("text"),
        )

    def deduplicate_and_drop_nulls(members: Column) -> Column:
        last_per_key = F.filter(
            members,
            lambda member, i: ~member["key"].eqNullSafe(F.get(members, i + 1)["key"]),
        )
        return F.filter(last_per_key["text"], lambda member: ~member.endswith(":null"))

    members = F.transform(F.split(F.btrim(flat_object, F.lit("{}")), ","), parse_member)
    return F.concat(
        F.lit("{"),
        F.array_join(let(F.sort_array(members), deduplicate_and_drop_nulls), ","),
        F.lit("}"),
    )


def _canonicalize_bottom_up(text: Column) -> Column:
    """Canonicalize JSON with string operations. Each pass rewrites and masks the innermost objects and arrays."""

    def collapse_container(container: Column) -> Column:
        return _mask_punctuation(
            F.when(
                container.startswith("{"), _canonicalize_flat_object(container)
            ).otherwise(container)
        )

    def collapse_level(acc: Column, _: Column) -> Column:
        is_container = acc.startswith("{") | acc.startswith("[")
        return F.when(
            is_container,
            _replace_matches(acc, _INNERMOST_CONTAINER_PATTERN, collapse_container),
        ).otherwise(acc)

    normalized = normalize_escapes(
        normalize_numbers(
            F.regexp_replace(text, rf"({JSON_STRING_PATTERN})|\s++", "$1")
        )
    )
    levels = F.array_repeat(F.lit(0), F.regexp_count(text, F.lit(r"[\[{]")))
    return _unmask_punctuation(
        F.aggregate(
            levels,
            _replace_matches(normalized, _NEXT_STRING_PATTERN, _mask_punctuation),
            collapse_level,
        )
    )


def canonical_json(text: Column | str) -> Column:
    """Convert well-formed JSON text to canonical form.

    Nearly all records take the fast path, a round trip through VARIANT. The rest, such as those with duplicate
    keys or exponent notation, fall back to string rewriting, which is slower but gives the same canonical form.
    """
    if isinstance(text, str):
        return _canonicalize_column(text)
    variant_json = F.when(
        ~text.rlike(_VARIANT_UNSUPPORTED_PATTERN), F.to_json(F.try_parse_json(text))
    )
    return F.coalesce(
        F.regexp_replace(variant_json, _NULL_MEMBERS_PATTERN, "$1"),
        _canonicalize_bottom_up(text),
    )


# Cached because building the expression in Python takes longer than planning a query that uses it.
@cache
def _canonicalize_column(name: str) -> Column:
    return canonical_json(F.col(name))
