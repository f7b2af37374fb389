"""Test that each query with a SQL definition returns the same rows as that SQL."""

import pytest

from tests.builders import run_concurrently
from tests.comparison import assert_same_table, read_documented_columns, run_sql
from vacancyflow.operators.skew import BROADCAST_BYTES_SETTING
from vacancyflow.plans.catalog import QUERIES, load_sql_definitions

SQL = load_sql_definitions()

# Queries that join to a lookup table whose size grows with the input.
QUERIES_WITH_LOOKUPS = (
    "search_hits",
    "vacancy_listing_spells",
    "salary_at_publication_rate",
    "salary_outliers",
    "salary_market_position",
    "competing_offers",
    "area_demand_rollup",
    "employer_pay_premium",
    "employer_identity",
)
# Daily pipeline queries, from the search log and collector folders to the marts.
DAILY_PIPELINE_QUERIES = (
    "daily_run",
    "merge_dumps",
    "read_rates",
    "clean_vacancies",
    "average_salary_by_city_profession",
)


def run_queries(spark, data_dir, query_names):
    return run_concurrently(
        lambda name: QUERIES[name](spark, data_dir).toArrow(), query_names
    )


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_dir):
    return run_queries(spark, awkward_dir, SQL)


@pytest.fixture(scope="module")
def unbroadcast_results(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "300")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return run_queries(session, awkward_dir, QUERIES_WITH_LOOKUPS)


@pytest.fixture(scope="module")
def sample_results(spark, sample_data):
    return run_queries(spark, str(sample_data / "sf0.001"), DAILY_PIPELINE_QUERIES)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_edge_cases(name, awkward_results, awkward_dir):
    expected = run_sql(awkward_dir, SQL[name])
    assert expected.column_names == read_documented_columns()[name]
    assert expected.num_rows, "the odd rows must give the query something to return"
    assert_same_table(awkward_results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_query_matches_sql_when_lookups_are_too_large_to_broadcast(
    name, unbroadcast_results, awkward_dir
):
    assert_same_table(
        unbroadcast_results[name].result(), run_sql(awkward_dir, SQL[name])
    )


@pytest.mark.parametrize("name", DAILY_PIPELINE_QUERIES)
def test_query_matches_sql_on_sample_data(name, sample_results, sample_data):
    assert_same_table(
        sample_results[name].result(), run_sql(str(sample_data / "sf0.001"), SQL[name])
    )


def test_all_queries_are_documented():
    assert all(query.__doc__ for query in QUERIES.values())
    assert list(read_documented_columns()) == list(QUERIES)
