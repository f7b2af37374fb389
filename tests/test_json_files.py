"""Test that the JSON readers match a reference parser regardless of input splits. Malformed inputs are intentional."""

import gzip
import json
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import plain_json
from tests.builders import MONDAY, as_json, make_df, collect_sorted, make_vacancy
from vacancyflow.jobs.cleaning import clean_json_files
from vacancyflow.operators.cleaning import clean_vacancies, parse_records
from vacancyflow.operators.skew import BROADCAST_BYTES_SETTING
from vacancyflow.sources.files import read_cleaned, read_collector_files
from vacancyflow.sources.json_arrays import JsonArrays
from vacancyflow.sources.json_files import JsonFiles

RECORDS = [
    {"id": n, "text": 'a "[{" \\', "roles": [{"n": n}, {}], "none": []}
    for n in range(12)
]


def store(folder: Path, contents: dict[str, str]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def make_json_layouts() -> dict[str, str]:
    lines = list(map(json.dumps, RECORDS))
    pretty_json = json.dumps(RECORDS, indent=2)
    valid_layouts = {
        "one line": json.dumps(RECORDS),
        "lines": "\n".join(lines),
        "pretty": pretty_json,
        "_hidden/windows": f"\r\n{pretty_json}\n\n".replace("\n", "\r\n"),
        "a+b 100%/_x/_y/joined": re.sub(r"\},\s+\{", "}, {", pretty_json),
        "line each": "[\n" + ",\n".join(lines) + "\n]",
        "commas first": "[" + "\r,".join(lines) + "]",
    }
    edge_cases = {
        "no bytes": "",
        "_hidden/white": " \t\r\n",
        "empty": "[\n]",
        "two arrays": f"{pretty_json}\n{pretty_json}",
        "trailing comma": "[\n" + ",\n".join(lines) + ",\n]",
        "no comma": "[\n" + "\n".join(lines) + "\n]",
        "a number": "[\n{},\n7,\n{}\n]",
        "nested": "[\n[\n{}\n]\n]",
        "wrapped": json.dumps({"items": RECORDS}, indent=1),
        "broken string": '[{"a": "x\n{y"}]',
    }
    rng = random.Random(4)
    for i in range(40):
        content = rng.choice(list(valid_layouts.values()))
        offset = rng.randrange(len(content))
        edge_cases[f"mangled {i}"] = (
            content[:offset]
            + rng.choice(["", "\n", ",", "]", "{", '"'])
            + content[offset + 1 :]
        )
    return {
        f"{name}.json": content
        for name, content in (valid_layouts | edge_cases).items()
    }


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


def assert_matches_reference_parser(
    source: JsonFiles, folder: Path, contents: dict[str, str]
) -> None:
    reference_by_path = {
        f"file:{folder}/{name}": (content, *plain_json.read_file(content))
        for name, content in contents.items()
    }
    actual = sorted(
        plain_json.canonical(row.record) for row in source.records().collect()
    )
    assert actual == sorted(
        record for _, records, _ in reference_by_path.values() for record in records
    )
    blank_files = [
        (path, "blank", 0)
        for path, (content, _, _) in reference_by_path.items()
        if not content.strip()
    ]
    corrupt_files = [
        (path, "damaged", count)
        for path, (_, _, count) in reference_by_path.items()
        if count
    ]
    assert collect_sorted(source.problems()) == sorted(
        blank_files + corrupt_files, key=repr
    )


def test_all_layouts_match_reference_parser(spark, tmp_path):
    source = JsonFiles(
        spark,
        store(
            tmp_path, make_json_layouts() | {"notes.txt": "{}", ".partial/a.json": "{}"}
        ),
    )
    assert_matches_reference_parser(source, tmp_path, make_json_layouts())


def test_split_files_match_reference_parser(small_splits, tmp_path):
    small_splits.conf.set(BROADCAST_BYTES_SETTING, "600")
    contents = dict(list(make_json_layouts().items())[:30])
    source = JsonFiles(small_splits, store(tmp_path, contents), whole_file_bytes=0)
    assert_matches_reference_parser(source, tmp_path, contents)


def test_large_file_is_read_in_parallel_without_shuffle(small_splits, tmp_path, capsys):
    lines = [as_json(make_vacancy(id=str(vacancy_id))) for vacancy_id in range(40)]
    source = JsonFiles(
        small_splits,
        store(tmp_path, {"large.json": "\n".join([*lines[:20], "{cut", *lines[20:]])}),
    )
    partitions = (
        source.records()
        .groupBy(F.spark_partition_id())
        .agg(F.collect_list("record"))
        .collect()
    )
    assert len(partitions) >= 8 and sorted(
        record for _, records in partitions for record in records
    ) == sorted(lines)
    assert collect_sorted(source.problems(), "damaged_lines") == [(1,)]
    source.records().explain()
    assert not re.search(r"\bExchange|Python", capsys.readouterr().out)


def test_small_files_are_scanned_once_for_validation_and_once_for_records(
    spark, tmp_path
):
    def get_bytes_read() -> int:
        return (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
            .get("file")
            .getLong("bytesRead")
        )

    contents = {
        name: make_json_layouts()[name] + " " * 500_000
        for name in ("pretty.json", "lines.json", "two arrays.json")
    }
    input_dir = store(tmp_path, contents)
    assert spark.read.text(input_dir).count()
    baseline_bytes = get_bytes_read()
    assert_matches_reference_parser(JsonFiles(spark, input_dir), tmp_path, contents)
    assert get_bytes_read() - baseline_bytes < 2.5 * sum(map(len, contents.values()))


def test_small_and_large_files_are_read_as_one_batch(spark, tmp_path):
    contents = dict(list(make_json_layouts().items())[:20])
    assert len(contents["line each.json"]) < 1000 < len(contents["pretty.json"])
    source = JsonFiles(spark, store(tmp_path, contents), whole_file_bytes=1000)
    assert_matches_reference_parser(source, tmp_path, contents)


def test_handles_bom_gzip_nulls_and_duplicates(spark, tmp_path):
    contents = {
        "a": '\ufeff[\n{"id":null}\n]',
        "b": '\ufeff{"id":1}\r{"id":1}',
        "c": "\ufeff\n",
        "d": "null\n[null]",
    }
    (tmp_path / "e.gz").write_bytes(gzip.compress(b'{"id":2}\n{cut'))
    source = JsonFiles(spark, store(tmp_path, contents), names="*")
    assert collect_sorted(source.records()) == [
        ('{"id":1}',),
        ('{"id":1}',),
        ('{"id":2}',),
        ('{"id":null}',),
    ]
    problems = [
        (Path(path).name, problem, line_count)
        for path, problem, line_count in collect_sorted(source.problems())
    ]
    assert problems == [("c", "blank", 0), ("d", "damaged", 2), ("e.gz", "damaged", 1)]


def test_single_line_array_is_splittable(small_splits, tmp_path):
    large_array = [
        {"id": n, "text": '}, {"Ж\\' * (n % 4), "more": [{"a": "]"}]}
        for n in range(200)
    ]
    contents = make_json_layouts() | {
        "long.json": as_json(large_array),
        "brace.json": "{",
        "open end.json": "[{}]{",
    }
    source = JsonArrays(
        small_splits, store(tmp_path, contents | {"marked.json": "\ufeff[]"})
    )
    expected_arrays = {
        name: plain_json.parse_objects(content) for name, content in contents.items()
    }
    actual = sorted(
        plain_json.canonical(row.record) for row in source.records().collect()
    )
    assert actual == sorted(
        plain_json.written(record)
        for records in expected_arrays.values()
        for record in records or []
    )
    expected_problems = {
        name: "damaged" if contents[name].strip() else "blank"
        for name in expected_arrays
        if expected_arrays[name] is None
    }
    assert {
        row.path.removeprefix(f"file:{tmp_path}/"): row.problem
        for row in source.problems().collect()
    } == expected_problems


@pytest.mark.parametrize("reader", [JsonFiles, JsonArrays])
def test_empty_folder_returns_no_records_or_problems(spark, tmp_path, reader):
    source = reader(spark, str(tmp_path))
    assert source.records().isEmpty() and source.problems().isEmpty()


def test_file_listing_stays_in_jvm(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    responses = []
    original_send_command = client.send_command
    contents = {
        f"_collector{n}/_old/{n}.json": "" if n % 2 else "[]" for n in range(60)
    }

    def send_and_record(*args, **kwargs):
        responses.append(response := original_send_command(*args, **kwargs))
        return response

    with monkeypatch.context() as patch:
        patch.setattr(client, "send_command", send_and_record)
        files_df = read_collector_files(spark, store(tmp_path, contents))
    assert responses and not any("_collector" in response for response in responses)
    assert dict(collect_sorted(files_df, "path", "content")) == {
        f"file:{tmp_path}/{name}": content for name, content in contents.items()
    }


def test_cleaned_sample_dumps_match_reference_parser(
    spark, rates, sample_data, tmp_path
):
    rows = pq.read_table(sample_data / "sf0.01" / "dump_files.parquet").to_pylist()
    contents = [row["content"] for row in rows if row["path"].endswith(".json")]
    reference_records = (
        record for content in contents for record in plain_json.read_file(content)[0]
    )
    distinct_records = {
        json.dumps(json.loads(record, parse_int=str)): json.loads(record)
        for record in reference_records
    }
    numbered_rows = [
        (json.dumps(record | {"number": n}),)
        for n, record in enumerate(distinct_records.values())
    ]
    expected = collect_sorted(
        clean_vacancies(
            parse_records(make_df(spark, numbered_rows, "record string")), rates
        )
    )

    input_dir = store(tmp_path / "raw", {row["path"]: row["content"] for row in rows})
    cleaned_dir = clean_json_files(
        spark, input_dir, rates, str(tmp_path / "cleaned"), MONDAY
    )
    assert expected and collect_sorted(read_cleaned(spark, cleaned_dir)) == expected


def test_cleaning_packs_small_files_into_one_partition(spark, rates, tmp_path):
    session, partition_counts = spark.newSession(), []
    session.conf.unset("spark.sql.files.openCostInBytes")
    session.conf.set("spark.sql.files.minPartitionNum", "1")

    class PartitionCountingReader(JsonFiles):
        def records(self):
            partition_counts.append(self._scan.rdd.getNumPartitions())
            return super().records()

    input_dir = store(
        tmp_path / "raw",
        {f"{n}.json": as_json([make_vacancy(id=str(n))]) for n in range(100)},
    )
    cleaned_dir = clean_json_files(
        session,
        input_dir,
        rates,
        str(tmp_path / "cleaned"),
        MONDAY,
        reader=PartitionCountingReader,
    )
    assert partition_counts == [1] and sorted(
        row.vacancy_id for row in read_cleaned(spark, cleaned_dir).collect()
    ) == list(range(100))
    assert session.conf.get("spark.sql.files.openCostInBytes", None) is None
