"""Test that the archive deduplicates records and restores every dump. Truncated dumps are intentional."""

import json
from datetime import timedelta

import pytest

from tests.builders import MONDAY, make_dump_file, make_df, collect_sorted, make_vacancy
from vacancyflow import schemas
from vacancyflow.jobs.archive import DumpArchive
from vacancyflow.sinks.batches import AppendTable

TUESDAY = MONDAY + timedelta(1)
NORTH = f"north/{MONDAY}_vacancies.json"
SOUTH = f"south/{MONDAY}_vacancies.json"
LATER = f"{TUESDAY}_vacancies.json"


def make_dump_files_df(spark, contents: dict):
    return make_df(
        spark,
        [make_dump_file(path, content) for path, content in contents.items()],
        schemas.DUMP_FILES,
    )


def test_records_are_deduplicated_and_restored_to_original_positions(spark, tmp_path):
    archive = DumpArchive(spark, str(tmp_path))
    first_batch = {
        NORTH: '[{"b": 1.2E7, "a": null}, {"b": "12000000"}, {"b": 12000000.0}]',
        SOUTH: '[{"b"',
        "notes": "[{}]",
    }
    assert archive.add(make_dump_files_df(spark, first_batch)) == 2
    assert collect_sorted(spark.read.json(str(tmp_path / "corrupt_dumps")), "path") == [
        (SOUTH,)
    ]
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("*/batch-1/*")
    }

    second_batch = {
        NORTH: '[{"changed": 1}]',
        SOUTH: '[{"b": 1, "b": 12e6}, {"c": [null, "\\u0416"]}]',
        LATER: "[]",
    }
    assert [archive.add(make_dump_files_df(spark, second_batch)) for _ in range(2)] == [
        1,
        0,
    ]
    assert collect_sorted(
        archive.restore(), "path", "position", "record", "stored_by"
    ) == [
        (NORTH, 0, '{"b":12000000}', 1),
        (NORTH, 1, '{"b":"12000000"}', 1),
        (NORTH, 2, '{"b":12000000}', 1),
        (SOUTH, 0, '{"b":12000000}', 1),
        (SOUTH, 1, '{"c":[null,"Ж"]}', 2),
    ]
    assert spark.read.parquet(f"{tmp_path}/records/*").count() == 3
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }


@pytest.mark.parametrize("table", ["sequences", "files"])
def test_interrupted_run_is_not_committed_and_can_be_retried(
    spark, tmp_path, monkeypatch, table
):
    archive = DumpArchive(spark, str(tmp_path))
    original_write = AppendTable.write
    archive.add(make_dump_files_df(spark, {NORTH: [{"n": 1}]}))

    def write_or_fail(self, df, batch_id):
        if self.path.endswith(table):
            raise InterruptedError
        return original_write(self, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "write", write_or_fail)
        archive.add(make_dump_files_df(spark, {SOUTH: [{"n": 2}, {"n": 3}]}))
    assert collect_sorted(archive.restore(), "record") == [('{"n":1}',)]
    archive.add(make_dump_files_df(spark, {LATER: [{"n": 2}]}))
    assert collect_sorted(archive.restore(), "record", "stored_by") == [
        ('{"n":1}', 1),
        ('{"n":2}', 2),
    ]
    assert archive.faults().isEmpty()


def test_restores_dump_files_by_date_range_with_skewed_records(
    spark, tmp_path, little_broadcast_room
):
    records = [
        make_vacancy(id=str(number if number % 3 else 0)) for number in range(60)
    ]
    dumps = {NORTH: records[:30], LATER: records[20:]}
    archive = DumpArchive(spark, str(tmp_path))
    files_df = make_dump_files_df(spark, dumps)
    archive.add(files_df)
    restored_df = archive.restore_files()
    assert {row.path: json.loads(row.content) for row in restored_df.collect()} == dumps
    assert collect_sorted(restored_df, "path", "modified_at") == collect_sorted(
        files_df, "path", "modified_at"
    )
    assert [
        json.loads(row.content)
        for row in archive.restore_files(first=TUESDAY).collect()
    ] == [records[20:]]


def test_reports_dumps_with_missing_records(spark, tmp_path):
    archive = DumpArchive(spark, str(tmp_path))
    assert archive.restore().isEmpty() and archive.faults().isEmpty()
    archive.add(make_dump_files_df(spark, {NORTH: [{"n": 1}]}))
    archive.add(
        make_dump_files_df(spark, {SOUTH: [{"n": 1}, {"n": 2}], LATER: [{"n": 2}]})
    )
    for part_file in tmp_path.glob("records/batch-1/part-*"):
        part_file.unlink()
    assert collect_sorted(archive.faults()) == [(NORTH, 1, 0), (SOUTH, 2, 1)]
