import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import awkward
from tests.builders import (
    as_json,
    make_df,
    make_salary,
    make_raw_df,
    collect_sorted,
    make_vacancy,
)
from vacancyflow import schemas
from vacancyflow.operators import marts
from vacancyflow.operators.cleaning import clean_vacancies, dedup_raw, parse_records
from vacancyflow.reports.quality import rejected_records
from vacancyflow.sources.files import read_raw

# Each input record is paired with its expected (salary, experience), or None if cleaning drops it.
CASES = [
    (make_vacancy(), (150_000, "0")),
    (make_vacancy(), None),
    (make_vacancy(snippet={"requirement": "b"}), (150_000, "0")),
    (
        make_vacancy(
            id="2",
            salary=make_salary(1000, 3000, "USD"),
            experience={"name": "От 1 года до 3 лет"},
        ),
        (193_000, "1"),
    ),
    (
        make_vacancy(
            id="3", area={"name": "Алматы"}, salary=make_salary(400_000, 800_000, "KZT")
        ),
        (150_000, "0"),
    ),
    (
        make_vacancy(
            id="4", salary=make_salary(90_000, 0), experience={"name": "Более 6 лет"}
        ),
        (90_000, "6"),
    ),
    (make_vacancy(id="5", salary=make_salary(0, 2000, "EUR")), (206_500, "0")),
    (make_vacancy(id="6", salary=make_salary(0, 0)), (0, "0")),
    (make_vacancy(id="7", salary=make_salary(120_000, None)), None),
    (make_vacancy(id="8", salary=make_salary(None, 80_000)), None),
    (make_vacancy(id="9", salary=None), None),
    (make_vacancy(id="10", salary=make_salary(1000, 2000, "BAD")), (1500, "0")),
    (make_vacancy(id="11", salary=make_salary(100_000, 200_000, None)), (150_000, "0")),
    (make_vacancy(id="12", experience={"name": "от 1 года до 3 лет"}), None),
    (make_vacancy(id="13", experience={"name": "Более шести лет"}), (150_000, "")),
    (make_vacancy(id="x14"), None),
    (make_vacancy(id="15", employer=None), None),
    (
        make_vacancy(id="16", name="Analyst", published_at="2023-10-01T01:30:00+0300"),
        (150_000, "0"),
    ),
    (make_vacancy(id="17", published_at="not-a-date"), None),
    (make_vacancy(id="18", name="data engineer"), (150_000, "0")),
]
RECORDS = [record for record, _ in CASES]
EXPECTED_CLEANED_ROWS = sorted(
    (int(record["id"]), *expected) for record, expected in CASES if expected
)


def kept(cleaned_df):
    return sorted(
        collect_sorted(cleaned_df, "vacancy_id", "average_salary", "experience")
    )


def test_typed_records_are_cleaned(spark, rates):
    cleaned_df = clean_vacancies(make_raw_df(spark, RECORDS), rates)
    assert cleaned_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.CLEANED
    ]
    assert kept(cleaned_df) == EXPECTED_CLEANED_ROWS
    date_parts = set(
        collect_sorted(cleaned_df, "day_of_week", "hour", "day", "month", "year")
    )
    assert date_parts == {(2, 22, 30, 9, 2023), (2, 9, 2, 10, 2023)}


def test_json_strings_and_files_produce_same_cleaned_rows(spark, rates, tmp_path):
    json_df = make_df(
        spark, [(as_json(record),) for record in RECORDS], "record string"
    )
    assert kept(clean_vacancies(parse_records(json_df), rates)) == EXPECTED_CLEANED_ROWS
    (tmp_path / "dump.json").write_text(as_json(RECORDS), encoding="utf-8")
    assert (
        kept(clean_vacancies(read_raw(spark, str(tmp_path / "dump.json")), rates))
        == EXPECTED_CLEANED_ROWS
    )


def test_dump_without_salaries_yields_empty_result(spark, rates, tmp_path):
    (tmp_path / "dump.json").write_text(
        as_json([make_vacancy(salary=None)], indent=2), encoding="utf-8"
    )
    raw_df = read_raw(spark, str(tmp_path / "dump.json"), multiLine="true")
    assert raw_df.count() == 1
    assert clean_vacancies(raw_df, rates).isEmpty()


def test_json_without_vacancy_fields_raises_schema_error(spark, tmp_path):
    (tmp_path / "dump.json").write_text('{"errors": [{"type": "quota"}]}')
    with pytest.raises(schemas.SchemaError, match="only errors"):
        read_raw(spark, str(tmp_path / "dump.json"))


def test_one_sided_salary_handling_and_time_zone_are_configurable(spark, rates):
    cleaned_df = clean_vacancies(
        make_raw_df(spark, RECORDS[8:11]), rates, zone="Europe/Moscow", one_sided="use"
    )
    assert collect_sorted(cleaned_df, "vacancy_id", "average_salary", "hour") == [
        (7, 120_000, 12),
        (8, 80_000, 12),
    ]


def test_schema_error_lists_missing_fields(spark, rates):
    raw_df = (
        make_raw_df(spark, RECORDS)
        .drop("published_at")
        .selectExpr("* EXCEPT (area)", "struct(area.id) AS area")
    )
    with pytest.raises(schemas.SchemaError, match="area.name, published_at"):
        clean_vacancies(raw_df, rates)


def test_dedup_distinguishes_null_struct_from_struct_of_nulls(spark):
    records = [
        make_vacancy(salary=None),
        make_vacancy(salary=make_salary(None, None, None)),
        make_vacancy(salary=None),
    ]
    assert dedup_raw(make_raw_df(spark, records)).count() == 2


def test_builds_salary_demand_and_weekday_marts(spark, rates):
    mart_dfs = marts.build_marts(clean_vacancies(make_raw_df(spark, RECORDS), rates))
    titles = ["Analyst", "Data Engineer", "Data Engineer", "data engineer"]
    group_keys = list(zip(titles, ["Москва", "Алматы", "Москва", "Москва"]))
    salaries = [150_000, 150_000, 1_091_000 / 9, 150_000]
    assert collect_sorted(mart_dfs[marts.SALARY.name]) == [
        (*key, salary) for key, salary in zip(group_keys, salaries)
    ]
    assert collect_sorted(mart_dfs[marts.DEMAND.name]) == [
        (*key, count) for key, count in zip(group_keys, [1, 1, 9, 1])
    ]
    assert collect_sorted(mart_dfs[marts.WEEKDAY.name]) == [(1, 11), (6, 1)]
    assert collect_sorted(marts.preview(mart_dfs[marts.DEMAND.name], count=2)) == [
        (1, *group_keys[0], 1),
        (2, *group_keys[1], 1),
    ]


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.sampled_from(awkward.make_raw_rows()[:40]), min_size=20, max_size=60),
    st.integers(1, 5),
)
def test_each_distinct_record_is_either_cleaned_or_rejected(
    spark, rates, records, num_partitions
):
    raw_df = make_raw_df(spark, records).repartition(num_partitions)
    distinct_records = {repr({**record, "dump_date": None}) for record in records}
    assert clean_vacancies(raw_df.union(raw_df), rates).count() + rejected_records(
        raw_df, rates
    ).count() == len(distinct_records)
