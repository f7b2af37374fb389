"""Hashing for nested values that distinguishes null from missing at every nesting level."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

FINGERPRINT_TYPE = "struct<high: bigint, low: bigint>"


def _flatten_hash_args(
    path: str, dtype: DataType, seed: int, depth: int = 0
) -> list[str]:
    """Flatten a value into SQL arguments for `xxhash64`, adding null flags because `xxhash64` skips nulls."""
    if isinstance(dtype, StructType):
        args = [
            arg
            for field in dtype
            for arg in _flatten_hash_args(
                f"{path}.`{field.name}`", field.dataType, seed, depth
            )
        ]
    elif isinstance(dtype, ArrayType):
        element_args = ", ".join(
            _flatten_hash_args(f"element{depth}", dtype.elementType, seed, depth + 1)
        )
        args = [
            f"size({path})",
            f"transform({path}, element{depth} -> xxhash64({seed}, {element_args}))",
        ]
    elif isinstance(dtype, MapType):
        key = f"key{depth}"
        entry_args = _flatten_hash_args(
            key, dtype.keyType, seed, depth + 1
        ) + _flatten_hash_args(f"{path}[{key}]", dtype.valueType, seed, depth + 1)
        entry_hashes = f"transform(array_sort(map_keys({path})), {key} -> xxhash64({seed}, {', '.join(entry_args)}))"
        args = [f"size({path})", entry_hashes]
    else:
        args = [path]
    return [f"{path} IS NULL", *args]


def content_hash(fields: Iterable[StructField], seed: int = 0) -> Column:
    """Return a 64-bit hash of `fields`. Rows that `groupBy` treats as equal get the same hash."""
    args = (
        arg
        for field in fields
        for arg in _flatten_hash_args(f"`{field.name}`", field.dataType, seed)
    )
    return F.expr(f"xxhash64({seed}, {', '.join(args)})")


def row_fingerprint(fields: list[StructField]) -> Column:
    """Return a 128-bit fingerprint of `fields`. The collision probability among 10^12 distinct rows is 10^-15."""
    return F.struct(
        content_hash(fields, 1).alias("high"), content_hash(fields, 2).alias("low")
    )
