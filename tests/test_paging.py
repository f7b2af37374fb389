from tests.builders import make_df, make_search_page, collect_sorted, make_vacancy
from vacancyflow import schemas
from vacancyflow.operators.paging import SearchLog, union_searches
from vacancyflow.reports import searches


def make_pages_df(spark, pages):
    return make_df(spark, pages, schemas.SEARCH_PAGES)


def test_pagination_stop_conditions(spark):
    pages = [make_search_page(1, page_number, 2) for page_number in (3, 2, 2, 1, 0)]
    pages += [
        make_search_page(2, 0, 3),
        make_search_page(2, 1, 3, status=500),
        make_search_page(2, 2, 3),
    ]
    pages += [make_search_page(3, 0, 3, status=403, body=None)]
    pages += [make_search_page(4, 0, 0)]
    pages += [make_search_page(5, 0, 3), make_search_page(5, 2, 3)]
    pages += [
        make_search_page(6, -1, -1),
        make_search_page(6, 0, 5),
        make_search_page(6, 1, 1),
        make_search_page(6, 2, 5),
    ]
    pages += [
        make_search_page(7, 0, 1, body='{"pages": 1}'),
        make_search_page(7, 2**31 - 1, 1),
    ]
    search_log = SearchLog(make_pages_df(spark, pages))
    expected_pages = [(1, 0), (1, 1), (1, 2), (2, 0), (4, 0), (5, 0), (6, 0), (6, 1)]
    assert (
        collect_sorted(search_log.accepted_pages(), "search_id", "page")
        == expected_pages
    )
    assert collect_sorted(
        search_log.failures(), "search_id", "tag", "outcome", "page", "status"
    ) == [
        (2, "sql", "bad_status", 1, 500),
        (3, "sql", "bad_status", 0, 403),
        (5, "sql", "missing", 1, None),
        (7, "sql", "bad_body", 0, 200),
    ]


def test_skewed_search_is_ranked_without_gaps(
    spark, little_broadcast_room, monkeypatch
):
    monkeypatch.setattr(searches, "_PAGES_PER_BAND", 16)
    long_search_pages = [
        make_search_page(
            0,
            page_number,
            100,
            [
                {"id": f"{page_number}.{item_index}"}
                for item_index in range(page_number % 3)
            ],
        )
        for page_number in range(101)
    ]
    short_search_pages = [
        make_search_page(search_id, 0, 0) for search_id in range(1, 20)
    ]
    hits_df = searches.search_hits(
        SearchLog(
            make_pages_df(
                spark,
                long_search_pages[::-1] + short_search_pages + long_search_pages[:9],
            )
        )
    )
    expected_ids = [
        f"{page_number}.{item_index}"
        for page_number in range(101)
        for item_index in range(page_number % 3)
    ]
    assert sorted(collect_sorted(hits_df, "hit_rank", "id")) == list(
        enumerate(expected_ids, 1)
    )


def test_union_searches_allows_missing_columns(spark):
    first_df = make_pages_df(spark, [make_search_page(1, 0, 0, [make_vacancy()])])
    second_df = make_pages_df(
        spark, [make_search_page(2, 0, 0, [make_vacancy()], tag="java")]
    ).drop("fetched_at")
    union_df = union_searches({"first": first_df, "second": second_df})
    assert collect_sorted(SearchLog(union_df).records(), "tag") == [("java",), ("sql",)]
