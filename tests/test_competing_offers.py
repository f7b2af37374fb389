"""Test that competing offer counts are correct for any market partitioning and use one shuffle. Offers are synthetic."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.builders import MONDAY, make_salary, make_raw_df, make_vacancy, write_parquet
from tests.comparison import assert_same_table, run_sql
from vacancyflow import schemas
from vacancyflow.operators.skew import BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES
from vacancyflow.plans import inputs
from vacancyflow.plans.catalog import load_sql_definitions
from vacancyflow.reports.salaries import competing_offers


def offer(vacancy_id, employer_id, salary_from, salary_to, **overrides) -> dict:
    return (
        make_vacancy(
            id=vacancy_id,
            employer={"id": employer_id},
            salary=make_salary(salary_from, salary_to),
            dump_date=MONDAY,
        )
        | overrides
    )


@pytest.fixture(scope="module")
def offers_dir(tmp_path_factory) -> str:
    rng, rows = random.Random(1), []
    for _ in range(400):
        salary_from, salary_to = sorted(rng.choices(range(1, 12), k=2))
        rows.append(
            offer(
                str(rng.randrange(200)),
                rng.choice("aaaabcde"),
                salary_from,
                salary_to,
                name=rng.choice("xxxxxxxyz"),
            )
        )
    edge_cases = [
        {"id": None},
        {"id": ""},
        {"employer": None},
        {"name": None},
        {"area": None},
        {"salary": None},
    ]
    edge_cases += [
        {"salary": make_salary(*bounds)}
        for bounds in [(None, 2), (0, 2), (3, 2), (1, math.inf), (1, math.nan)]
    ]
    rows += rows[:50] + [
        offer("1", "a", 1, 2) | overrides
        for overrides in [{"name": "alone"}, *edge_cases]
    ]
    data_dir = tmp_path_factory.mktemp("offers")
    write_parquet(rows, schemas.RAW_VACANCIES, data_dir / "raw_vacancies.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("crowded", "room"),
    [(n, DEFAULT_BROADCAST_BYTES) for n in (0, 60, 1000)] + [(60, 300)],
)
def test_matches_sql_reference_across_skew_and_broadcast_thresholds(
    spark, offers_dir, crowded, room
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, str(room))
    actual = competing_offers(
        inputs.read_raw_vacancies(session, offers_dir), crowded
    ).toArrow()
    assert_same_table(
        actual, run_sql(offers_dir, load_sql_definitions()["competing_offers"])
    )


def test_returns_no_rows_without_valid_offers(spark):
    for rows in ([], [offer(None, "a", 1, 2)]):
        assert competing_offers(make_raw_df(spark, rows)).isEmpty()


@pytest.mark.parametrize("options", [{}, {"crowded_offers": 60}])
def test_offers_are_shuffled_once_before_exploding_salary_bounds(
    spark, offers_dir, capsys, options
):
    competing_offers(inputs.read_raw_vacancies(spark, offers_dir), **options).explain(
        "formatted"
    )
    (shuffle_input,) = re.findall(
        r"^\(\d+\) Exchange\n(Input .*)", capsys.readouterr().out, re.MULTILINE
    )
    assert not re.search("bound#|sum#", shuffle_input)


def test_skewed_single_employer_market_is_split_across_partitions(spark):
    result_df = competing_offers(
        make_raw_df(spark, [offer(str(n), "a", 1, 2) for n in range(400)]),
        crowded_offers=50,
    )
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 200
