from itertools import cycle, product
from types import SimpleNamespace

import pytest

from tests.builders import make_df, collect_sorted
from vacancyflow import schemas, storage
from vacancyflow.session import defaults
from vacancyflow.sinks.batches import AppendTable, KeyedTable
from vacancyflow.sinks.files import write_cleaned
from vacancyflow.sinks.marts import FolderTarget
from vacancyflow.sources.files import read_cleaned

EDGE_CASE_TEXTS = [
    "",
    " a ",
    "a,b",
    '"',
    '""',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "\\N",
    "null",
    "#",
    "\ufeff",
    "😀",
]


def make_cleaned_rows(texts):
    salaries = cycle(
        [0.1 + 0.2, 0.0, -5e-324, 1.7976931348623157e308, float("inf"), float("-inf")]
    )
    return [
        (n, text, text, text, next(salaries), text, text, text, 1, 2, 3, 4, 2023)
        for n, text in enumerate(texts)
    ]


def test_cleaned_rows_round_trip_through_csv(spark, tmp_path):
    short_texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(' ",\\\n\r\t\x00Ж', repeat=length)
    ]
    path = str(tmp_path)
    rows = make_cleaned_rows([*EDGE_CASE_TEXTS, *short_texts, "long " * 20_000])
    write_cleaned(make_df(spark, rows, schemas.CLEANED), path)
    assert sorted(collect_sorted(read_cleaned(spark, path))) == rows
    assert sorted(
        collect_sorted(read_cleaned(spark, path), *schemas.CLEANED.names[:5])
    ) == [row[:5] for row in rows]


def test_write_cleaned_overwrites_parquet_output(spark, tmp_path):
    for texts in (EDGE_CASE_TEXTS, ["only"]):
        write_cleaned(
            make_df(spark, make_cleaned_rows(texts), schemas.CLEANED),
            str(tmp_path),
            "parquet",
        )
    assert collect_sorted(
        read_cleaned(spark, str(tmp_path), file_format="parquet")
    ) == make_cleaned_rows(["only"])


def test_read_cleaned_rejects_mismatched_csv_header(spark, tmp_path):
    (tmp_path / "part.csv").write_text(
        ",".join(reversed(schemas.CLEANED.names)) + "\n" + ",".join("1" * 13) + "\n"
    )
    with pytest.raises(Exception, match="header"):
        read_cleaned(spark, str(tmp_path)).collect()


def test_append_table_ignores_uncommitted_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "n int")
    assert table.read().collect() == []
    for batch_id in (0, 1, 1, 2):
        table.write(make_df(spark, [(batch_id,)], "n int"), batch_id)
    (tmp_path / "batch-2" / "_SUCCESS").unlink()
    assert collect_sorted(table.read()) == [(0,), (1,)]
    assert collect_sorted(table.read(before=1)) == [(0,)]
    assert table.next_batch() == 2


def test_compaction_limits_directories_scanned(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "n bigint", compact_after=4)
    for batch_id in range(14):
        table.write(spark.range(batch_id, batch_id + 1, 1, 1).toDF("n"), batch_id)
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 4
    table.write(spark.range(13, 14).toDF("n"), 13)
    for before in (None, 13, 10, 5):
        assert sorted(collect_sorted(table.read(before))) == [
            (n,) for n in range(before or 14)
        ]


def test_default_compaction_limits_scan_to_16_directories(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "n bigint")
    for batch_id in range(100):
        table.write(spark.range(batch_id, batch_id + 1, 1, 1).toDF("n"), batch_id)
        assert (
            len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 16
        )
    assert sorted(collect_sorted(table.read())) == [(n,) for n in range(100)]


def test_failed_write_preserves_previous_table(spark, tmp_path):
    target = FolderTarget(str(tmp_path))
    df = spark.range(0, 8, 1, 4)
    target.replace("mart", df)
    with pytest.raises(Exception, match="halfway"):
        target.replace(
            "mart", df.selectExpr("IF(id < 4, -id, raise_error('halfway')) AS id")
        )
    assert target.read(spark, "mart", df.schema).count() == 8
    assert [path.name for path in tmp_path.iterdir()] == ["mart"]
    target.replace("mart", df.limit(1))
    assert spark.read.parquet(str(tmp_path / "mart")).count() == 1
    assert (
        spark.read.parquet(str(next((tmp_path / ".replaced").iterdir()))).count() == 8
    )


def test_upsert_keeps_latest_change_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, n int", ("key",), compact_after=2
    )
    batches = [
        [("a", 1, False), (None, 1, False)],
        [("a", 2, False), ("b", 2, False)],
        [("b", None, True)],
        [(None, None, False)],
    ]
    for batch_id, changes in enumerate(batches):
        table.upsert(
            make_df(spark, changes, "key string, n int, removed boolean"), batch_id
        )
    table.upsert(make_df(spark, [("a", 99)], "key string, n int"), 1)
    assert (tmp_path / "snapshot-2").exists()
    assert collect_sorted(table.read()) == [("a", 2), (None, None)]
    assert collect_sorted(table.read(before=2)) == [("a", 2), ("b", 2), (None, 1)]
    assert collect_sorted(
        table.read(2, matching=make_df(spark, [("b",), ("b",)], "key string"))
    ) == [("b", 2)]


def test_defaults_respect_session_config_and_are_unset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("spark.chosen", "by the user")
    with defaults(session, {"spark.chosen": "default", "spark.open": "default"}):
        assert [session.conf.get(key) for key in ("spark.chosen", "spark.open")] == [
            "by the user",
            "default",
        ]
    assert [session.conf.get(key, None) for key in ("spark.chosen", "spark.open")] == [
        "by the user",
        None,
    ]


def make_stub_session(master, checkpoint_dir=None):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        sparkContext=context,
        conf=SimpleNamespace(get=lambda key, default: checkpoint_dir),
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    assert (
        storage.get_checkpoint_dir(make_stub_session("yarn", "hdfs:///work/"))
        == "hdfs:///work"
    )
    local_session = make_stub_session("local[2]")
    assert (
        storage.get_checkpoint_dir(local_session)
        == storage.get_checkpoint_dir(local_session)
        == local_session.sparkContext.folder
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            storage.get_checkpoint_dir(make_stub_session(master))


def test_rejects_overlapping_source_and_target_paths(spark, tmp_path):
    storage.require_disjoint_paths(spark, f"{tmp_path}/raw", f"{tmp_path}/raw_merged")
    for target in (f"{tmp_path}/raw/merged", f"file:{tmp_path}/raw/", str(tmp_path)):
        with pytest.raises(storage.PathOverlapError):
            storage.require_disjoint_paths(spark, f"{tmp_path}/raw", target)
