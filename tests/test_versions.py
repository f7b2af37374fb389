"""Test that versioned folders recover from a crash at any point and that reruns leave no redundant copies."""

from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest

from tests.builders import MONDAY, make_df, make_raw_df, collect_sorted, make_vacancy
from vacancyflow import storage, versions
from vacancyflow.jobs.cleaning import clean_batch
from vacancyflow.sinks.files import write_merged, write_table
from vacancyflow.sinks.marts import FolderTarget
from vacancyflow.sources.files import read_cleaned, read_dumps
from vacancyflow.versions import (
    RETAINED_VERSIONS_SETTING,
    UnknownVersionError,
    VersionedFolder,
)

TUESDAY = MONDAY + timedelta(1)
WEDNESDAY = MONDAY + timedelta(2)


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def write_version(folder: VersionedFolder, text: str) -> None:
    def write(staging_dir: str) -> None:
        to_local_path(staging_dir).mkdir(parents=True)
        (to_local_path(staging_dir) / "content").write_text(text)

    folder.replace(write)


def content(folder: VersionedFolder) -> str:
    return (to_local_path(folder.readable()) / "content").read_text()


@pytest.fixture
def stop_after(monkeypatch):
    """Return a runner that simulates a killed process by failing every rename after the first `max_renames`."""

    def run_until_crash(max_renames: int, action) -> None:
        call_counter = count()

        def failing_rename(*args):
            if next(call_counter) >= max_renames:
                raise KeyboardInterrupt
            storage.rename(*args)

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(versions, "rename", failing_rename)
            action()

    return run_until_crash


def test_next_run_recovers_from_crash_between_renames(spark, tmp_path, stop_after):
    folder = VersionedFolder(spark, str(tmp_path / "odd [name]"))
    write_version(folder, "old")
    stop_after(1, lambda: write_version(folder, "new"))
    assert (
        not to_local_path(folder.path).exists()
        and content(folder) == "old"
        and not folder.expired()
    )

    def failing_write(_):
        raise OSError("the input went away")

    with pytest.raises(OSError, match="went away"):
        folder.replace(failing_write)
    assert folder.readable() == folder.path and content(folder) == "new"
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        ".replaced",
        "odd [name]",
    ]


def test_failed_second_rename_restores_previous_version(spark, tmp_path, monkeypatch):
    folder = VersionedFolder(spark, str(tmp_path / "table"))
    write_version(folder, "old")

    def failing_rename(session, source, target):
        if ".staged" in source:
            raise OSError("no room")
        storage.rename(session, source, target)

    monkeypatch.setattr(versions, "rename", failing_rename)
    with pytest.raises(OSError, match="no room"):
        write_version(folder, "new")
    assert (content(folder), folder.versions(), folder.expired()) == ("old", [], [])


def test_recover_does_not_restore_retired_table(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "table"))
    write_version(folder, "old")
    folder.retire()
    folder.recover()
    assert not to_local_path(folder.readable()).exists()
    folder.roll_back(*folder.versions())
    assert content(folder) == "old"


def test_readers_see_previous_mart_during_incomplete_swap(spark, tmp_path, stop_after):
    target = FolderTarget(str(tmp_path))
    target.replace("mart", spark.range(3))
    stop_after(1, lambda: target.replace("mart", spark.range(5)))
    assert target.read(spark, "mart", spark.range(0).schema).count() == 3


def test_versions_beyond_retention_limit_expire_but_are_not_deleted(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(RETAINED_VERSIONS_SETTING, "2")
    folder, sibling = (
        VersionedFolder(session, str(tmp_path / name)) for name in ("table", "table-2")
    )
    for version in range(6):
        write_version(folder, str(version))
        write_version(sibling, "other")
    assert [
        (to_local_path(path) / "content").read_text() for path in folder.expired()
    ] == ["0", "1", "2"]
    folder.roll_back(folder.versions()[1])
    assert (
        content(folder) == "1"
        and (
            to_local_path(folder.copy_of(folder.versions()[-1])) / "content"
        ).read_text()
        == "5"
    )
    with pytest.raises(UnknownVersionError):
        folder.roll_back("yesterday")


def history(spark, records_by_day: dict):
    return make_df(
        spark,
        [(day, record) for day in records_by_day for record in records_by_day[day]],
        "day date, record string",
    )


def test_repeated_merges_rewrite_only_changed_partitions(spark, tmp_path):
    root = str(tmp_path / "history")
    records_by_day = {}
    for run in range(10):
        records_by_day[MONDAY + timedelta(run // 2)] = ["{}", "{}"]
        changes = write_merged(history(spark, records_by_day), root, "day")
        assert changes == ({} if run % 2 else {max(records_by_day): "added"})
    assert len(list(tmp_path.rglob("part-*"))) == len(records_by_day)

    del records_by_day[MONDAY]
    records_by_day[TUESDAY] = ["{}"]
    assert write_merged(history(spark, records_by_day), root, "day") == {
        TUESDAY: "replaced",
        MONDAY: "removed",
    }
    assert collect_sorted(read_dumps(spark, root, "day")) == collect_sorted(
        history(spark, records_by_day)
    )
    assert len(list(tmp_path.glob("history/.replaced/*"))) == 2


@pytest.mark.parametrize("renames", range(5))
def test_interrupted_merge_keeps_partitions_intact_and_completes_on_rerun(
    spark, tmp_path, stop_after, renames
):
    root = str(tmp_path / "history")
    write_merged(
        history(spark, dict.fromkeys([MONDAY, TUESDAY, WEDNESDAY], ["old"] * 2)),
        root,
        "day",
    )
    new_df = history(spark, dict.fromkeys([MONDAY, TUESDAY], ["new"] * 2))
    stop_after(renames, lambda: write_merged(new_df, root, "day"))
    record_counts = collect_sorted(
        read_dumps(spark, root, "day").groupBy("day", "record").count()
    )
    assert [(day, row_count) for day, _, row_count in record_counts] == [
        (MONDAY, 2),
        (TUESDAY, 2),
        (WEDNESDAY, 2),
    ]
    write_merged(new_df, root, "day")
    assert collect_sorted(read_dumps(spark, root, "day")) == collect_sorted(new_df)
    assert not list(tmp_path.rglob(".staged-*"))


def test_cleaning_reruns_create_no_redundant_versions(spark, rates, tmp_path):
    raw_df = make_raw_df(
        spark, [make_vacancy(id=str(i), name="two\nlines") for i in range(9)]
    )
    for run in range(10):
        output_dir = clean_batch(
            raw_df.repartition(1 + run % 3), rates, str(tmp_path), MONDAY
        )
    assert [path.name for path in tmp_path.iterdir()] == [f"run_date={MONDAY}"]
    clean_batch(raw_df, rates, str(tmp_path), MONDAY, "parquet")
    assert read_cleaned(spark, output_dir, "parquet").count() == 9


def test_rerun_overwrites_table_with_corrupt_file_or_different_schema(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(3).coalesce(1), path)
    # Deliberately corrupt the part file.
    next(to_local_path(path).glob("part-*")).write_text("not Parquet")
    assert write_table(spark.range(3), path).count() == 3
    write_table(spark.range(3).toDF("number"), path)
    assert spark.read.parquet(path).columns == ["number"]


def test_previous_checkpoint_is_deleted_after_next_is_written(spark):
    def count_checkpoints() -> int:
        return len(
            storage.glob(spark, f"{storage.get_checkpoint_dir(spark)}/doubling-*")
        )

    with storage.Passes("doubling") as checkpoints:
        df = spark.range(1, 2)
        for _ in range(4):
            df = checkpoints.store(df.selectExpr("id * 2 AS id"))
        assert (collect_sorted(df), count_checkpoints()) == ([(16,)], 1)
    assert count_checkpoints() == 0
