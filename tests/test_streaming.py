"""Test that each streaming job's final output matches its SQL definition, regardless of arrival order or restarts."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from tests import awkward
from tests.builders import (
    MONDAY,
    make_df,
    run_concurrently,
    collect_sorted,
    make_vacancy,
    write_parquet,
)
from tests.comparison import assert_same_table, run_sql
from vacancyflow.plans import inputs
from vacancyflow.plans.catalog import load_sql_definitions
from vacancyflow.schemas import SchemaError
from vacancyflow.sources.tables import TABLES, stream_parquet, stream_table
from vacancyflow.streaming.closures import ClosedVacancies
from vacancyflow.streaming.publications import (
    EmployerSessions,
    HourlyPublications,
    SlidingDemand,
)
from vacancyflow.streaming.records import (
    ContinuousCleaning,
    DumpIngestion,
    SalaryMartStream,
)
from vacancyflow.streaming.searches import SearchFailures, SearchProgress
from vacancyflow.streaming.spells import ActivityPeriods

SQL = load_sql_definitions()
JOBS = {
    "stream_search_progress": (SearchProgress, "search_pages"),
    "stream_closed_vacancies": (ClosedVacancies, "raw_vacancies"),
    "stream_sliding_demand": (SlidingDemand, "raw_vacancies"),
    "stream_employer_sessions": (EmployerSessions, "raw_vacancies"),
    "ingest_new_dumps": (DumpIngestion, "dump_files"),
    "stream_clean_vacancies": (ContinuousCleaning, "raw_vacancies"),
    "stream_salary_mart": (SalaryMartStream, "raw_vacancies"),
    "stream_hourly_publications": (HourlyPublications, "raw_vacancies"),
    "stream_search_failures": (SearchFailures, "search_pages"),
}


def arrivals(table: str) -> list[list[dict]]:
    """Return three input batches that interleave days, pages and duplicates. The latest dumps arrive in the second."""
    if table != "raw_vacancies":
        rows = (
            awkward.search_pages() if table == "search_pages" else awkward.dump_files()
        )
        return [rows[offset::3] for offset in range(3)]
    older = [
        row
        for row in awkward.make_raw_rows()
        if row["dump_date"] < awkward.DUMP_DAYS[9]
    ]
    newer = [
        row
        for row in awkward.make_raw_rows()
        if row["dump_date"] >= awkward.DUMP_DAYS[9]
    ]
    return [
        older[::2],
        newer[::2] + newer[1::4] + older[1::8],
        newer[3::4] + older[3::4] + older[5::8],
    ]


def delete_last_commit(job_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before the last batch commits."""
    for commits_dir in job_dir.glob("progress/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in commits_dir.iterdir():
            if file.name.lstrip(".").partition(".")[0] == str(last_batch_id):
                file.unlink()


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory):
    rates = inputs.rates(spark, awkward_dir)
    base_dir = tmp_path_factory.mktemp("streams")

    def run_job(name):
        job_cls, table = JOBS[name]
        source_dir = base_dir / name / "source"
        job_dir = base_dir / name / "job"
        job = job_cls(
            spark,
            str(job_dir),
            *([rates] if job_cls in (ContinuousCleaning, SalaryMartStream) else []),
        )
        first_batch, second_batch, third_batch = arrivals(table)
        write_parquet(first_batch, TABLES[table], source_dir / "0.parquet")
        write_parquet(second_batch, TABLES[table], source_dir / "1.parquet")
        job.run(
            stream_parquet(spark, str(source_dir), TABLES[table], files_per_batch=1)
        )
        delete_last_commit(job_dir)
        write_parquet(third_batch, TABLES[table], source_dir / "2.parquet")
        for _ in ("with a new file", "with nothing new"):
            job.run(
                stream_parquet(spark, str(source_dir), TABLES[table], files_per_batch=1)
            )
        return job

    return run_concurrently(run_job, JOBS)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_sql_after_late_data_restarts_and_replay(
    name, finished, awkward_dir
):
    job = finished[name].result()
    result_df = job.landed_files() if isinstance(job, DumpIngestion) else job.read()
    assert_same_table(result_df.toArrow(), run_sql(awkward_dir, SQL[name]))


def test_accepted_records_are_emitted_exactly_once(finished, awkward_dir):
    emitted_df = (
        finished["stream_search_progress"]
        .result()
        .released_records()
        .select("search_id", "page", "position")
    )
    expected = run_sql(awkward_dir, SQL["search_hits"]).select(emitted_df.columns)
    assert_same_table(emitted_df.toArrow(), expected)


def test_corrupt_dumps_are_reported_once(spark, finished, awkward_dir):
    report_df = spark.read.json(
        f"{finished['ingest_new_dumps'].result().root}/corrupt"
    ).select("path")
    expected_sql = (
        f"SELECT path FROM ({SQL['dump_file_audit']}) WHERE verdict = 'corrupt'"
    )
    assert_same_table(report_df.toArrow(), run_sql(awkward_dir, expected_sql))


def test_stale_rows_are_quarantined_with_all_columns(spark, finished, awkward_dir):
    stale_df = spark.read.parquet(
        f"{finished['stream_hourly_publications'].result().root}/stale"
    )
    assert stale_df.columns == TABLES["raw_vacancies"].names
    expected = run_sql(
        awkward_dir,
        f"""SELECT id, dump_date FROM raw_vacancies JOIN ({SQL["calendar_parts"]}) USING (published_at)
            WHERE id != '' AND zone = 'UTC' AND dump_date - published_ts::DATE > 30""",
    )
    assert expected.num_rows
    assert_same_table(stale_df.select("id", "dump_date").toArrow(), expected)


def test_activity_periods_merge_and_lookup_pushes_down_date_filter(
    spark, tmp_path, capsys
):
    def make_days_df(*offsets):
        return make_df(
            spark,
            [("a", MONDAY + timedelta(offset)) for offset in offsets],
            "id string, day date",
        )

    def read_period_offsets():
        return [
            ((start - MONDAY).days, (end - MONDAY).days)
            for _, start, end in sorted(collect_sorted(periods.read()))
        ]

    periods = ActivityPeriods(spark, str(tmp_path), ("id",), gap=7)
    periods.extend(make_days_df(*range(40), 53, 100), 0)
    assert read_period_offsets() == [(0, 39), (53, 53), (100, 100)]
    periods.extend(make_days_df(46, 20, 108), 1)
    assert read_period_offsets() == [(0, 53), (100, 100), (108, 108)]

    recent_df = periods.near(make_days_df(109), 2)
    recent_df.explain("formatted")
    pushed_filters = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert pushed_filters and all(
        f"GreaterThanOrEqual(last_day,{MONDAY + timedelta(102)})" in line
        for line in pushed_filters
    )
    assert recent_df.count() == 1
    with pytest.raises(SchemaError, match="start a new folder"):
        periods.extend(make_days_df(109), 5)


def test_result_is_empty_before_first_batch(spark, tmp_path):
    for job_cls in (DumpIngestion, SlidingDemand):
        assert collect_sorted(job_cls(spark, str(tmp_path)).read()) == []


def test_streams_deduplicate_on_full_record_and_reject_schema_changes(
    spark, rates, tmp_path
):
    def write_and_stream(file_name, **extra_columns):
        schema = StructType(
            [
                *TABLES["raw_vacancies"],
                *(StructField(column, StringType()) for column in extra_columns),
            ]
        )
        write_parquet(
            [make_vacancy(dump_date=MONDAY, **extra_columns)],
            schema,
            tmp_path / "raw_vacancies.parquet" / file_name,
        )
        return stream_table(spark, str(tmp_path), "raw_vacancies")

    mart_job = SalaryMartStream(spark, str(tmp_path / "mart"), rates)
    cleaning_job = ContinuousCleaning(spark, str(tmp_path / "cleaned"), rates)
    for expected_count, schedule in enumerate(["remote", "office"], 1):
        stream_df = write_and_stream(f"{schedule}.parquet", schedule=schedule)
        assert collect_sorted(mart_job.run(stream_df), "demand_count") == [
            (expected_count,)
        ]
        assert cleaning_job.run(stream_df).count() == expected_count
    with pytest.raises(SchemaError, match="responses"):
        mart_job.run(write_and_stream("wider.parquet", responses="1"))
