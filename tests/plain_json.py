"""Reference JSON parsing and serialization using `json` and exact decimals, for testing the Spark expressions."""

import json
import re
from decimal import Decimal


def _reject_constant(constant: str):
    raise ValueError(constant)


def load(text: str):
    return json.loads(
        text, parse_float=Decimal, parse_int=Decimal, parse_constant=_reject_constant
    )


def number(value: Decimal) -> str:
    fixed_point = format(value, "f")
    return (
        "0"
        if not value
        else fixed_point.rstrip("0").rstrip(".") if "." in fixed_point else fixed_point
    )


def written(value) -> str:
    if isinstance(value, dict):
        members = (
            f"{written(key)}:{written(value[key])}"
            for key in sorted(value)
            if value[key] is not None
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(written, value)) + "]"
    if isinstance(value, Decimal):
        return number(value)
    return (
        json.dumps(value, ensure_ascii=False)
        .encode("utf-8", "backslashreplace")
        .decode()
    )


def canonical(text: str) -> str:
    return written(load(text))


def parse_objects(text: str, or_single: bool = False) -> list[dict] | None:
    try:
        value = load(text)
    except ValueError:
        return None
    value = [value] if or_single and isinstance(value, dict) else value
    return (
        value
        if isinstance(value, list) and all(isinstance(item, dict) for item in value)
        else None
    )


def read_file(content: str) -> tuple[list[str], int]:
    """Return a raw file's records as canonical JSON, along with its corrupt line count."""
    parsed_file = parse_objects(content)
    parsed_lines = [
        parse_objects(line, or_single=True)
        for line in re.split("\r\n?|\n", content)
        if line.strip(" \t")
    ]
    chunks = parsed_lines if parsed_file is None else [parsed_file]
    return [
        written(record) for chunk in chunks for record in chunk or []
    ], chunks.count(None)
