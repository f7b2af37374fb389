"""Test that streaming folder ingestion also picks up files that Spark's file source skips."""

import json
from pathlib import Path

from tests.builders import MONDAY, as_json, collect_sorted, make_vacancy
from tests.test_streaming import delete_last_commit
from vacancyflow.sources.files import stream_collector_files
from vacancyflow.streaming.records import DumpIngestion, FolderIngestion

NAME = f"{MONDAY}_vacancies.json"


def deliver_dump(folder: Path, record_count: int) -> None:
    """Write a dump atomically, as a collector does. A count of zero produces an empty file."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / ".partial").write_text(
        as_json([make_vacancy()] * record_count) if record_count else "",
        encoding="utf-8",
    )
    (folder / ".partial").replace(folder / NAME)


def get_landed_counts(job: FolderIngestion) -> dict[str, int]:
    return {
        Path(path).parent.name: count
        for path, count in collect_sorted(job.landed_files(), "path", "record_count")
    }


def get_empty_dump_folders(job: FolderIngestion) -> list[str]:
    lines = (
        line
        for part in Path(job.root).glob("blank/part-*")
        for line in part.read_text().splitlines()
    )
    return [Path(json.loads(line)["path"]).parent.name for line in lines]


def test_running_stream_detects_empty_files_and_underscore_folders(spark, tmp_path):
    source = tmp_path / "collectors"
    deliver_dump(source / "north", 1)
    job = FolderIngestion(spark, str(tmp_path / "job"), str(source))
    (stream,) = job.start(job.arrivals(), every="100 milliseconds")
    try:
        stream.processAllAvailable()
        assert (get_landed_counts(job), get_empty_dump_folders(job)) == (
            {"north": 1},
            [],
        )

        deliver_dump(source / "north" / "_late" / "_again", 2)
        stream.processAllAvailable()
        assert get_landed_counts(job) == {"north": 1, "_again": 2}

        deliver_dump(source / "_south", 0)
        stream.processAllAvailable()
        assert get_empty_dump_folders(job) == ["_south"]

        deliver_dump(source / "_south", 3)
        deliver_dump(source / "a" / "b" / "c" / "d" / "e" / "_deep", 4)
        deliver_dump(source / "west", 5)
        stream.processAllAvailable()
    finally:
        stream.stop()
    expected_counts = {"north": 1, "_again": 2, "_south": 3, "_deep": 4, "west": 5}
    assert (get_landed_counts(job), get_empty_dump_folders(job)) == (
        expected_counts,
        [],
    )

    # On restart, the file source itself discovers the deeply nested folder and the last batch is replayed.
    delete_last_commit(tmp_path / "job")
    for _ in range(2):
        job.run(job.arrivals())
    assert get_landed_counts(job) == expected_counts


def test_resumes_ingestion_into_table_without_ledger(spark, tmp_path):
    source = tmp_path / "collectors"
    root = str(tmp_path / "job")
    deliver_dump(source / "north", 1)
    DumpIngestion(spark, root).run(stream_collector_files(spark, str(source)))
    deliver_dump(source / "south", 2)
    job = FolderIngestion(spark, root, str(source))
    job.run(job.arrivals())
    assert get_landed_counts(job) == {"north": 1, "south": 2}
