"""Pre-load data quality checks on the collector folders."""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancyflow.functions.canonical_json import JSON_STRING_PATTERN
from vacancyflow.functions.paths import parent_folder
from vacancyflow.functions.times import local_date
from vacancyflow.operators.dump_files import extract_dump_records, validate_files


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's folder, validation result, record count and days from dump date to arrival."""
    return validate_files(files).select(
        "path",
        parent_folder("path").alias("folder"),
        "dump_date",
        "verdict",
        "record_count",
        F.datediff(local_date("modified_at"), "dump_date").alias("days_late"),
    )


def find_missing_days(files: DataFrame) -> DataFrame:
    """Find date ranges with no valid dump between each folder's first and last dated files."""
    dumps = audit_files(files).where("dump_date IS NOT NULL")
    daily_status = dumps.groupBy("folder", "dump_date").agg(
        F.expr("bool_or(verdict = 'ok') AS usable"),
        F.expr("count_if(verdict != 'ok') AS unusable_files"),
    )
    # Each day with a valid dump starts a new group (`stretch`). A folder has at most one row per day.
    folder_window = Window.partitionBy("folder").orderBy("dump_date")
    with_group_ids = daily_status.withColumns(
        {
            "stretch": F.count_if("usable").over(folder_window),
            "until": F.coalesce(
                F.date_sub(F.lead("dump_date").over(folder_window), 1), "dump_date"
            ),
        }
    )
    gaps = with_group_ids.groupBy("folder", "stretch").agg(
        F.expr("min(IF(usable, dump_date + 1, dump_date)) AS gap_start"),
        F.expr("max(until) AS gap_end"),
        F.expr("sum(IF(usable, 0, unusable_files)) AS unusable_files"),
    )
    return gaps.where("gap_start <= gap_end").selectExpr(
        "folder",
        "gap_start",
        "gap_end",
        "datediff(gap_end, gap_start) + 1 AS gap_days",
        "unusable_files",
    )


def _normalize_json_record(record: Column | str) -> Column:
    """Reduce compact JSON to its structure: keep keys, blank string values and truncate numbers to one digit."""
    key_re = f"({JSON_STRING_PATTERN}:)"
    string_re = f'(?=(")){JSON_STRING_PATTERN}'
    number_re = r"-?(\d)[\d.eE+-]*"
    return F.regexp_replace(record, f"{key_re}|{string_re}|{number_re}", "$1$2$2$3")


def _extract_field_types(normalized_json: Column | str) -> Column:
    """Extract distinct (`field_path`, `json_type`) pairs, recursing into JSON objects but not arrays."""
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        bool: "boolean",
        type(None): "null",
    }

    def iter_field_types(obj: dict, prefix: str) -> Iterator[tuple[str, str]]:
        for key, value in obj.items():
            yield prefix + key, type_names[type(value)]
            if isinstance(value, dict):
                yield from iter_field_types(value, f"{prefix}{key}.")

    def parse_field_types(text: str) -> list[dict]:
        return [
            {"field_path": path, "json_type": dtype}
            for path, dtype in set(iter_field_types(json.loads(text), ""))
        ]

    @F.pandas_udf("array<struct<field_path: string, json_type: string>>")
    def parse_field_types_udf(records: pd.Series) -> pd.Series:
        return records.map(parse_field_types)

    return parse_field_types_udf(normalized_json)


def schema_drift(files: DataFrame) -> DataFrame:
    """List each field path and JSON type in the valid dumps, with its record count and first and last seen dates.

    Records are first grouped by structure, so only the few distinct structures are parsed in Python.
    """
    structures = (
        extract_dump_records(files)
        .groupBy(_normalize_json_record("record").alias("shape"))
        .agg(
            F.count("*").alias("records"),
            F.min("dump_date").alias("first"),
            F.max("dump_date").alias("last"),
        )
    )
    field_types = structures.select(
        "records", "first", "last", F.inline(_extract_field_types("shape"))
    )
    return field_types.groupBy("field_path", "json_type").agg(
        F.sum("records").alias("record_count"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
