"""Test data builders. All employers, vacancies and rates are synthetic."""

import json
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vacancyflow import schemas

RATE_DATE = date(2023, 10, 1)
MONDAY = date(2023, 10, 2)
NOON = datetime(2023, 10, 2, 12, tzinfo=UTC)


def make_rate_entry(code: str, nominal: str, value: str) -> str:
    fields = {"CharCode": code, "Nominal": nominal, "Name": "Валюта", "Value": value}
    return (
        "<Valute>"
        + "".join(f"<{tag}>{text}</{tag}>" for tag, text in fields.items())
        + "</Valute>"
    )


def make_rates_xml(*entries: str) -> bytes:
    return f'<?xml version="1.0" encoding="windows-1251"?><ValCurs>{"".join(entries)}</ValCurs>'.encode(
        "cp1251"
    )


RATES_XML = make_rates_xml(
    make_rate_entry("USD", "1", "96,5000"),
    make_rate_entry("EUR", "1", "103,2500"),
    make_rate_entry("KZT", "100", "25,0000"),
    make_rate_entry("USD", "1", "1,0000"),
    make_rate_entry("BAD", "1", "нет данных"),
    make_rate_entry("BAD", "1", "2,0000"),
)


def make_salary(low, high, currency="RUR") -> dict:
    return {"from": low, "to": high, "currency": currency}


def make_vacancy(**overrides) -> dict:
    record = {
        "id": "1",
        "name": "Data Engineer",
        "employer": {"id": "10", "name": "Acme"},
        "area": {"id": "1", "name": "Москва"},
        "salary": make_salary(100_000, 200_000),
        "experience": {"name": "Нет опыта"},
        "employment": {"name": "Полная занятость"},
        "published_at": "2023-10-02T12:00:00+0300",
        "snippet": {"requirement": "a"},
    }
    return record | overrides


def as_json(value, **options) -> str:
    return json.dumps(value, ensure_ascii=False, **options)


def make_search_page(
    search_id: int, number: int, total: int, items: Iterable[dict] = (), **overrides
) -> dict:
    body = as_json({"items": list(items), "found": 7, "pages": total, "page": number})
    metadata = {
        "search_id": search_id,
        "run_date": MONDAY,
        "tag": "sql",
        "page": number,
        "status": 200,
    }
    return metadata | {"fetched_at": NOON, "body": body} | overrides


def make_dump_file(
    path: str, content: str | list[dict], modified_at: datetime = NOON
) -> dict:
    text = content if isinstance(content, str) else as_json(content)
    return {"path": path, "modified_at": modified_at, "content": text}


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def write_parquet(rows: Iterable[dict], schema: StructType, path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(make_arrow_table(records, schema))


def make_raw_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return make_df(
        spark,
        ({"dump_date": MONDAY} | record for record in records),
        schemas.RAW_VACANCIES,
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=repr
    )


def run_concurrently(func: Callable, cases: Iterable) -> dict[object, Future]:
    """Run the cases in a thread pool, since each spends most of its time waiting for small Spark jobs."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}
