"""Test that a dump split across tasks matches a whole-file read. Malformed inputs are intentional."""

import json

from pyspark.sql import functions as F

from tests import plain_json
from tests.builders import MONDAY, RATES_XML, as_json, collect_sorted, make_vacancy
from tests.test_json_files import make_json_layouts, store
from vacancyflow import storage
from vacancyflow.cli import main
from vacancyflow.operators.dump_files import split_records_and_corrupt_dumps
from vacancyflow.sources.files import read_cleaned, read_dump_parts

DUMP_FILENAME = f"{MONDAY}_vacancies.json"


def test_split_and_whole_file_reads_return_same_records_and_corrupt_dumps(
    spark, tmp_path
):
    high_precision_json = (
        '[{"n": 1e400, "m": 0.10000000000000000001, "text": "😀\\u0000"}, {"n": 12000000.0}]'
        + " " * 1200
    )
    contents = make_json_layouts() | {
        "exact": high_precision_json,
        "marked": f"\ufeff{high_precision_json}",
        "spaces": " " * 1200,
        "none": f"[{' ' * 1200}]",
    }
    misnamed_files = {
        "north/2023-02-30_vacancies.json": high_precision_json,
        f"north/{DUMP_FILENAME}.bak": high_precision_json,
    }
    input_dir = store(
        tmp_path,
        {f"{name}/{DUMP_FILENAME}": content for name, content in contents.items()}
        | misnamed_files,
    )
    whole_df, split_df = (
        read_dump_parts(spark, input_dir, whole_dump_bytes=threshold)
        for threshold in (10**6, 1100)
    )
    assert whole_df.count() == len(contents) + 1 < split_df.count()

    records_df, corrupt_df = split_records_and_corrupt_dumps(split_df)
    expected_records_df, expected_corrupt_df = split_records_and_corrupt_dumps(whole_df)
    actual = collect_sorted(records_df, "path", "record")
    assert actual == collect_sorted(
        expected_records_df, "path", "record"
    ) and collect_sorted(corrupt_df) == collect_sorted(expected_corrupt_df)
    assert len(actual) == sum(
        len(plain_json.parse_objects(content) or []) for content in contents.values()
    )


def test_large_dump_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    records = [make_vacancy(id=str(vacancy_id)) for vacancy_id in range(300)]
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    parts_df = read_dump_parts(
        session,
        store(tmp_path, {DUMP_FILENAME: as_json(records)}),
        whole_dump_bytes=1000,
    )
    rows = collect_sorted(parts_df.select("content", F.spark_partition_id()))
    assert (
        len({partition_id for _, partition_id in rows}) > 1
        and max(len(content) for content, _ in rows) < 1000
    )
    assert (
        sorted(
            (record for content, _ in rows for record in json.loads(content)),
            key=lambda record: int(record["id"]),
        )
        == records
    )


def test_merge_and_backfill_combine_large_and_small_dumps(spark, tmp_path):
    large_dump = as_json([make_vacancy(id=str(vacancy_id)) for vacancy_id in range(20)])
    dumps = {
        "north": large_dump,
        "south": as_json([make_vacancy(id="3")]),
        "west": large_dump.replace('"id": "', '"id": "7')[:-1],
    }
    input_dir = store(
        tmp_path / "collectors",
        {f"{name}/{DUMP_FILENAME}": content for name, content in dumps.items()},
    )
    (tmp_path / "rates.xml").write_bytes(RATES_XML)
    common_args = f"--input {input_dir} --split-above 1000 --report {tmp_path}/report"
    main(f"merge {common_args} --output {tmp_path}/history".split())
    main(
        f"backfill {common_args} --rates {tmp_path}/rates.xml --output {tmp_path}/cleaned".split()
    )
    assert spark.read.text(f"{tmp_path}/history").count() == 21
    cleaned_df = read_cleaned(spark, f"{tmp_path}/cleaned", filed_by="dump_date")
    assert sorted(row.vacancy_id for row in cleaned_df.collect()) == list(range(20))
    assert collect_sorted(spark.read.json(f"{tmp_path}/report"), "path") == [
        (f"file:{input_dir}/west/{DUMP_FILENAME}",)
    ]


def test_large_dump_materializes_only_fragments_and_pieces(
    spark, tmp_path, monkeypatch
):
    materialized_names = []
    original_fresh_folder = storage.fresh_folder
    monkeypatch.setattr(
        storage,
        "fresh_folder",
        lambda *args: materialized_names.append(args[1])
        or original_fresh_folder(*args),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    # Cover splits that start inside a string, start inside a nested value, or contain no record start.
    records = [
        {"id": n, "text": '{"[ ' * (n % 5 * 90), "more": [{"a": {}}] * (n % 3 * 70)}
        for n in range(15)
    ]
    parts_df = read_dump_parts(
        session,
        store(tmp_path, {DUMP_FILENAME: as_json(records)}),
        whole_dump_bytes=1000,
    )
    actual = [
        record
        for (content,) in collect_sorted(parts_df, "content")
        for record in json.loads(content)
    ]
    assert sorted(actual, key=lambda record: record["id"]) == records
    assert materialized_names == ["json-fragments", "json-pieces"]
