"""Test that logs from multiple crawlers merge without search ID collisions, data loss or duplicates."""

import pytest

from tests import awkward
from tests.builders import make_df, make_search_page, collect_sorted, make_vacancy
from vacancyflow import schemas
from vacancyflow.jobs.crawl_logs import MergedLog
from vacancyflow.operators.paging import SearchLog, union_searches
from vacancyflow.sinks.batches import AppendTable


def make_log_dfs(spark, **logs):
    return {
        name: make_df(spark, pages, schemas.SEARCH_PAGES)
        for name, pages in logs.items()
    }


def test_searches_with_same_id_in_different_logs_remain_distinct(spark):
    last_page = make_search_page(1, 1, 1)
    logs = make_log_dfs(
        spark,
        north=[make_search_page(1, 0, 1, [make_vacancy()]), last_page],
        south=[make_search_page(1, 0, 1, status=500), last_page],
    )
    searches_df = SearchLog(union_searches(logs)).searches()
    assert collect_sorted(searches_df, "search_id.*", "outcome") == [
        ("north", 1, "complete"),
        ("south", 1, "bad_status"),
    ]


def test_union_searches_rejects_missing_columns_and_empty_input(spark):
    with pytest.raises(schemas.SchemaError, match="north lacks these columns: body"):
        union_searches({"north": make_df(spark, [], schemas.SEARCH_PAGES).drop("body")})
    with pytest.raises(ValueError, match="at least one"):
        union_searches({})


def test_merge_appends_late_pages_to_existing_search_and_is_idempotent(spark, tmp_path):
    merged_log = MergedLog(spark, str(tmp_path))
    assert merged_log.merge(make_log_dfs(spark, north=[])) == 0
    assert (
        merged_log.merge(
            make_log_dfs(
                spark,
                north=[make_search_page(7, 0, 1, body="ёж")] * 2,
                south=[make_search_page(7, 0, 1, body=None)],
            )
        )
        == 2
    )
    initial_ids = set(collect_sorted(merged_log.searches()))
    late_logs = make_log_dfs(
        spark,
        north=[
            make_search_page(7, 1, 1, body="x"),
            make_search_page(-7, 0, 0, body=""),
        ],
        west=[make_search_page(7, 0, 0, body="yz")],
    )
    assert [merged_log.merge(late_logs) for _ in range(2)] == [3, 0]
    assert (
        initial_ids < set(collect_sorted(merged_log.searches()))
        and len(set(collect_sorted(merged_log.searches(), "search_id"))) == 4
    )
    assert collect_sorted(merged_log.summary().drop("search_id")) == [
        ("north", -7, 3, 1, 0),
        ("north", 7, 2, 2, 5),
        ("south", 7, 2, 1, 0),
        ("west", 7, 3, 1, 2),
    ]


def test_merge_interrupted_before_writing_pages_is_not_committed(
    spark, tmp_path, monkeypatch
):
    merged_log = MergedLog(spark, str(tmp_path))
    original_write = AppendTable.write
    logs = make_log_dfs(
        spark, north=[make_search_page(1, 0, 0)], south=[make_search_page(1, 0, 0)]
    )

    def write_or_fail(self, df, batch_id):
        if self.path.endswith("pages"):
            raise InterruptedError
        return original_write(self, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "write", write_or_fail)
        merged_log.merge(logs)
    assert merged_log.searches().isEmpty() and merged_log.pages().isEmpty()
    merged_log.merge(logs)
    assert collect_sorted(merged_log.summary(), "log", "added_by", "logged_pages") == [
        ("north", 1, 1),
        ("south", 1, 1),
    ]


def test_merged_log_contains_records_from_all_source_logs(
    spark, tmp_path, little_broadcast_room
):
    pages = awkward.search_pages()
    merged_log = MergedLog(spark, str(tmp_path))
    logs = make_log_dfs(spark, north=pages, south=pages[::2])
    merged_log.merge(make_log_dfs(spark, north=pages[::3], south=pages[::4]))
    merged_log.merge(logs)
    assert merged_log.pages().schema == schemas.SEARCH_PAGES
    for name, log_df in logs.items():
        search_ids_df = merged_log.searches().where(f"log = '{name}'")
        stored_pages_df = (
            merged_log.pages()
            .join(search_ids_df, "search_id")
            .select("local_id", *log_df.columns[1:])
        )
        assert collect_sorted(stored_pages_df) == collect_sorted(log_df.distinct())
    expected = [
        row
        for log_df in logs.values()
        for row in collect_sorted(SearchLog(log_df).records(), "run_date", "record")
    ]
    assert collect_sorted(
        SearchLog(merged_log.pages()).records(), "run_date", "record"
    ) == sorted(expected, key=repr)
