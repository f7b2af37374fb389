"""Validate, split and compare JSON text using native Spark expressions."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vacancyflow.functions.canonical_json import (
    JSON_STRING_PATTERN,
    NEXT_FLOAT_PATTERN,
    canonical_json,
    normalize_escapes,
    normalize_numbers,
)

# An element type that accepts only JSON objects and discards their content.
ANY_OBJECT_TYPE = "struct<_: string>"

# Randomly generated in each process so that it cannot collide with input data.
_SENTINEL_KEY = f"k{secrets.token_hex(16)}"

# Detects numbers that may lose precision as a double or be serialized in scientific notation.
_UNSAFE_NUMBER_PATTERN = r"[0-9](?:[0-9.]{15}|[0-9]{7}\.|\.000|[eE][+-]?[0-9])"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_json_strict(text: Column | str, data_type: str) -> Column:
    """Parse `text` as `data_type`, returning null unless it is exactly one well-formed JSON value of that type.

    Spark's parser returns partial results on error and ignores anything after the first value. An envelope exposes
    both cases: a parse error populates `damage`, and trailing text adds a key or hides the closing sentinel key.
    """
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":{{"value":'),
        text,
        F.lit(f',"{_SENTINEL_KEY}":null}}}}'),
    )
    parsed = F.from_json(
        envelope,
        f"{_SENTINEL_KEY} map<string, {data_type}>, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(result: Column) -> Column:
        has_expected_keys = F.map_keys(result[_SENTINEL_KEY]) == F.lit(
            ["value", _SENTINEL_KEY]
        )
        return F.when(
            result["damage"].isNull() & has_expected_keys,
            result[_SENTINEL_KEY]["value"],
        )

    return F.transform(F.array(parsed), unwrap)[0]


def count_objects(objects: Column) -> Column:
    """Return the length of an `ANY_OBJECT_TYPE` array, or null if the array is null or contains a JSON null."""
    return F.aggregate(
        objects, F.lit(0), lambda count, element: F.when(element.isNotNull(), count + 1)
    )


def record_count(text: Column | str) -> Column:
    """Return the element count if `text` is exactly one JSON array of objects, otherwise null."""
    return count_objects(parse_json_strict(text, f"array<{ANY_OBJECT_TYPE}>"))


def split_array(text: Column, field: str | None = None) -> Column:
    """Split a well-formed JSON array, or the array in an object's `field`, into single-line JSON strings.

    Spark reserializes the elements, converting numbers to doubles and escaping emoji. To preserve them, unsafe
    numbers are temporarily encoded as sentinel-prefixed strings, and emoji are unescaped afterwards.
    """
    encoded = F.regexp_replace(text, NEXT_FLOAT_PATTERN, f'$1"{_SENTINEL_KEY}$2"')
    safe_text = F.when(text.rlike(_UNSAFE_NUMBER_PATTERN), encoded).otherwise(text)
    elements = (
        F.from_json(safe_text, f"{field} array<string>")[field]
        if field
        else F.from_json(safe_text, "array<string>")
    )

    def decode_record(record: Column) -> Column:
        decoded = F.regexp_replace(
            normalize_escapes(record), f'"{_SENTINEL_KEY}([^"]*)"', "$1"
        )
        return F.when(
            record.contains(r"\uD") | record.contains(_SENTINEL_KEY), decoded
        ).otherwise(record)

    return F.transform(elements, decode_record)


def canonical_fingerprint(canonical: Column, integers_as_text: bool = False) -> Column:
    """Return the SHA-256 digest of canonical JSON.

    With `integers_as_text`, 41 and "41" hash the same, matching schema inference on a column containing both.
    """
    if integers_as_text:
        # Match all other strings in full so that their content is never mistaken for an integer.
        canonical = F.regexp_replace(
            canonical, f'"(0|-?[1-9][0-9]*+)"(?!:)|({JSON_STRING_PATTERN})', "$1$2"
        )
    return F.unhex(F.sha2(canonical, 256))


def json_fingerprint(record: Column | str, integers_as_text: bool = False) -> Column:
    """Hash a JSON record, ignoring key order, whitespace, null fields and value formatting."""
    return canonical_fingerprint(canonical_json(record), integers_as_text)


def parse_record(record: Column | str, schema: StructType) -> Column:
    """Parse a JSON record with `schema`. Fields of the wrong type become null."""
    return F.from_json(record, schema)


def render_record(record: Column) -> Column:
    """Serialize a struct to JSON with explicit nulls, unescaped non-ASCII text and plain decimal numbers."""
    return normalize_numbers(F.to_json(record, {"ignoreNullFields": "false"}))
