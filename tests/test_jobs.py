import json
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.builders import (
    MONDAY,
    as_json,
    make_dump_file,
    make_df,
    make_search_page,
    make_salary,
    make_raw_df,
    run_concurrently,
    collect_sorted,
    make_vacancy,
)
from tests.comparison import assert_same_table, run_sql
from vacancyflow import schemas
from vacancyflow.jobs import cleaning, daily, ingestion, publishing
from vacancyflow.jobs.incremental import CurrentVacancies, IncrementalSalaryMart
from vacancyflow.jobs.warehouse import Warehouse
from vacancyflow.operators.marts import SALARY
from vacancyflow.plans import inputs
from vacancyflow.plans.catalog import load_sql_definitions
from vacancyflow.sinks.batches import KeyedTable
from vacancyflow.sinks.files import append_by_day
from vacancyflow.sinks.marts import FolderTarget
from vacancyflow.sources.files import read_cleaned, read_dumps

TUESDAY = MONDAY + timedelta(1)
WEDNESDAY = MONDAY + timedelta(2)


def make_pages_df(spark, *pages):
    return make_df(spark, pages, schemas.SEARCH_PAGES)


def make_dump_files_df(spark, contents: dict[date, str | list[dict]]):
    files = [
        make_dump_file(f"north/{day}_vacancies.json", content)
        for day, content in contents.items()
    ]
    return make_df(spark, files, schemas.DUMP_FILES)


def read_output_lines(output_dir) -> list[str]:
    return [
        line
        for part_file in output_dir.rglob("part-*")
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]


def test_extract_dumps_preserves_records_and_overwrites_only_partitions_with_new_data(
    spark, tmp_path
):
    dumps_dir = str(tmp_path / "dumps")
    report_dir = str(tmp_path / "report")
    record = make_vacancy(name="Стажёр 😀\nудалённо", unknown={"deep": [1, None]})
    initial_df = make_pages_df(
        spark,
        make_search_page(1, 0, 0, [record, record]),
        make_search_page(2, 0, 0, [make_vacancy(id="old")], run_date=TUESDAY),
    )
    ingestion.extract_dumps(initial_df, dumps_dir, report_dir)
    rerun_df = make_pages_df(
        spark,
        make_search_page(3, 0, 0, status=503),
        make_search_page(4, 0, 0, [make_vacancy(id="new")], run_date=TUESDAY),
    )
    ingestion.extract_dumps(rerun_df, dumps_dir, report_dir)

    monday_lines = read_output_lines(tmp_path / "dumps" / f"run_date={MONDAY}")
    assert [json.loads(line) for line in monday_lines] == [record, record]
    assert "Стажёр 😀" in monday_lines[0]
    assert [
        json.loads(line)["id"]
        for line in read_output_lines(tmp_path / "dumps" / f"run_date={TUESDAY}")
    ] == ["new"]
    (failure,) = map(json.loads, read_output_lines(tmp_path / "report"))
    assert (failure["tag"], failure["status"]) == ("sql", 503)


def test_landing_is_write_once_and_ignores_uncommitted_batches(spark, tmp_path):
    assert ingestion.land_dumps(make_dump_files_df(spark, {}), str(tmp_path)) == 0
    assert (
        ingestion.land_dumps(make_dump_files_df(spark, {MONDAY: "[cut"}), str(tmp_path))
        == 1
    )
    next_batch_df = make_dump_files_df(spark, {MONDAY: "changed", TUESDAY: ""})
    ingestion.land_dumps(next_batch_df, str(tmp_path))
    (tmp_path / "batch-3" / "_SUCCESS").unlink()
    landing_table = ingestion.landing_table(spark, str(tmp_path))
    assert collect_sorted(landing_table.read(), "content") == [("[cut",)]
    assert [ingestion.land_dumps(next_batch_df, str(tmp_path)) for _ in range(2)] == [
        1,
        0,
    ]
    assert collect_sorted(
        landing_table.read(), "dump_date", "content", "landed_by"
    ) == [(MONDAY, "[cut", 2), (TUESDAY, "", 3)]


def test_merge_dumps_overwrites_history_and_reports_corrupt_dumps(spark, tmp_path):
    history_dir = str(tmp_path / "history")
    report_dir = str(tmp_path / "report")
    ingestion.merge_dumps(
        make_dump_files_df(spark, {WEDNESDAY: [make_vacancy()]}),
        history_dir,
        report_dir,
    )
    # The second dump is intentionally truncated.
    dumps_df = make_dump_files_df(
        spark, {MONDAY: [{"new": 1}] * 2, TUESDAY: as_json([make_vacancy()] * 2)[:-9]}
    )
    ingestion.merge_dumps(dumps_df, history_dir, report_dir)
    assert (
        collect_sorted(read_dumps(spark, history_dir, "dump_date"))
        == [(MONDAY, '{"new":1}')] * 2
    )
    (corrupt_dump,) = map(json.loads, read_output_lines(tmp_path / "report"))
    assert corrupt_dump["path"] == f"north/{TUESDAY}_vacancies.json"
    ingestion.merge_dumps(make_dump_files_df(spark, {}), history_dir, report_dir)
    assert read_dumps(spark, history_dir, "dump_date").isEmpty()


def test_backfill_resumes_and_rerun_overwrites_only_its_date_range(
    spark, rates, tmp_path
):
    cleaned_dir = str(tmp_path / "cleaned")

    def run_backfill(contents, **options):
        cleaning.clean_dump_files(
            make_dump_files_df(spark, contents),
            rates,
            cleaned_dir,
            str(tmp_path / "report"),
            **options,
        )
        return collect_sorted(
            read_cleaned(spark, cleaned_dir, filed_by="dump_date"),
            "dump_date",
            "vacancy_id",
        )

    days = (MONDAY, TUESDAY, WEDNESDAY)
    assert run_backfill({day: [make_vacancy()] for day in days}, last=MONDAY) == [
        (MONDAY, 1)
    ]
    assert run_backfill({day: [make_vacancy(id="2")] for day in days}, resume=True) == [
        (MONDAY, 1),
        (TUESDAY, 2),
        (WEDNESDAY, 2),
    ]
    updated_contents = {
        MONDAY: [make_vacancy(id="3")],
        TUESDAY: [make_vacancy(salary=None)],
        WEDNESDAY: [make_vacancy(id="3")],
    }
    assert run_backfill(updated_contents, first=TUESDAY) == [
        (MONDAY, 1),
        (WEDNESDAY, 3),
    ]


def test_daily_pipeline_retries_failed_stage_and_publishes_only_latest_day(
    spark, rates, tmp_path, monkeypatch
):
    folders = daily.DailyFolders.under(str(tmp_path))
    target = FolderTarget(str(tmp_path / "marts"))
    pages_df = make_pages_df(
        spark,
        make_search_page(1, 0, 0, [make_vacancy()]),
        make_search_page(
            2, 0, 0, [make_vacancy(salary=make_salary(10, 30))], run_date=TUESDAY
        ),
        make_search_page(3, 0, 0, run_date=WEDNESDAY),
    )
    assert daily.run_daily_pipeline(
        pages_df, rates, folders, target, [WEDNESDAY]
    ).isEmpty()
    assert not (tmp_path / "marts").exists()

    original_land_raw = daily.land_raw
    failures = [OSError("the storage went away")]

    def land_then_fail_once(*args):
        original_land_raw(*args)
        if failures:
            raise failures.pop()

    monkeypatch.setattr(daily, "land_raw", land_then_fail_once)
    marts_df = daily.run_daily_pipeline(pages_df, rates, folders, target)
    assert collect_sorted(marts_df, "run_date", "average_salary", "demand_count") == [
        (MONDAY, 150_000, 1),
        (TUESDAY, 20, 1),
    ]
    assert collect_sorted(
        daily.run_daily_pipeline(pages_df, rates, folders, target, [MONDAY]),
        "demand_count",
    ) == [(1,)]
    assert len(read_output_lines(tmp_path / "landing")) == 2
    assert collect_sorted(
        publishing.read_mart(spark, target, SALARY), "average_salary"
    ) == [(20,)]


def test_reruns_and_single_day_runs_match_full_run(spark, rates, tmp_path):
    folders = daily.DailyFolders.under(str(tmp_path))
    target = FolderTarget(str(tmp_path / "marts"))
    cross_midnight_pages = [
        make_search_page(1, 0, 1, [make_vacancy()]),
        make_search_page(1, 1, 1, [make_vacancy(id="2")], run_date=TUESDAY),
    ]
    for day in (TUESDAY, MONDAY):
        marts_df = daily.run_daily_pipeline(
            make_pages_df(spark, *cross_midnight_pages), rates, folders, target, [day]
        )
        assert collect_sorted(marts_df, "run_date", "demand_count") == [(day, 1)]
    late_page = make_search_page(
        2, 0, 0, [make_vacancy(id="3", salary=make_salary(0, 50_000))], run_date=TUESDAY
    )
    marts_df = daily.run_daily_pipeline(
        make_pages_df(spark, *cross_midnight_pages, late_page), rates, folders, target
    )
    assert collect_sorted(marts_df, "run_date", "demand_count") == [
        (MONDAY, 1),
        (TUESDAY, 2),
    ]
    assert collect_sorted(
        publishing.read_mart(spark, target, SALARY), "average_salary"
    ) == [(100_000,)]
    row_counts_by_version = {
        f"{path.parent.name}/{path.name}": len(read_output_lines(path))
        for path in tmp_path.glob("landing/*/v*")
    }
    assert row_counts_by_version == {
        f"run_date={day}/version={n}": n
        for day, n in [(MONDAY, 1), (TUESDAY, 1), (TUESDAY, 2)]
    }


def test_daily_pipeline_avoids_parallel_partition_discovery(spark, rates, tmp_path):
    session = spark.newSession()
    threshold_key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    session.conf.unset(threshold_key)
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    days = [MONDAY + timedelta(n) for n in range(37)]
    items = [make_vacancy(), make_vacancy(), make_vacancy(name=None), {}]
    pages = [
        make_search_page(n, 0, 0, items, run_date=day) for n, day in enumerate(days)
    ]
    pages_df = make_pages_df(
        session, *pages, pages[0], make_search_page(99, 0, 0, body=None)
    )
    folders = daily.DailyFolders.under(str(tmp_path))
    target = FolderTarget(str(tmp_path / "marts"))

    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    marts_df = daily.run_daily_pipeline(pages_df, rates, folders, target)
    assert sorted(collect_sorted(marts_df, "run_date", "demand_count")) == [
        (day, 1) for day in days
    ]
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = [
        stage
        for job in jobs
        for stage in map(tracker.getStageInfo, job.stageIds)
        if stage
    ]
    assert stages and len(days) not in [stage.numTasks for stage in stages]
    assert session.conf.get(threshold_key, None) is None


def test_merge_dumps_preserves_numeric_precision_and_rejects_trailing_json(
    spark, tmp_path
):
    high_precision_json = (
        '{"a":12345678901234567890.5,"b":[1e400,-7,"1.5 \\" 2e999"],"c":"😀"}'
    )
    # These dumps are intentionally malformed.
    suffixes = [
        '],"closed":true}',
        '],"x":[[1]',
        ',"x":null',
        "}}",
        '},"x":{"y":1',
        ",[]",
    ]
    malformed_dumps = {
        TUESDAY + timedelta(n): '[{"a":1}]' + suffix
        for n, suffix in enumerate(suffixes)
    }
    files_df = make_dump_files_df(
        spark, {MONDAY: f"[{high_precision_json}]"} | malformed_dumps
    )
    ingestion.merge_dumps(files_df, str(tmp_path / "all"), str(tmp_path / "report"))
    assert read_output_lines(tmp_path / "all") == [high_precision_json]
    assert len(read_output_lines(tmp_path / "report")) == len(suffixes)


def test_clean_json_files_processes_one_batch_and_reports_corrupt_files(
    spark, rates, tmp_path
):
    def make_vacancy_json(vacancy_id, **overrides):
        return as_json(make_vacancy(id=str(vacancy_id), **overrides))

    # Some of these files are intentionally malformed.
    contents = {
        "a.json": as_json(
            [make_vacancy(id="1", views=41, tags=["1", "2"]), make_vacancy(id="2")],
            indent=2,
        ),
        "_b/lines.json": f"{make_vacancy_json(1, tags=['1', '2'], views='41', gone=None)}\r\n\n[{make_vacancy_json(3)}]\n{make_vacancy_json(4)[:-5]}\n7",
        "c d/_e/more.json": f"{make_vacancy_json(1, views=41, tags=['12'])}\n{make_vacancy_json(5, salary=None)}",
        "cut.json": f"[{make_vacancy_json(6)},{make_vacancy_json(7)[:-5]}",
        "c d/zero.json": "",
        "white.json": " \n",
        "none.json": "[]",
        "notes.txt": make_vacancy_json(8),
    }
    for name, content in contents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(content, encoding="utf-8")
    cleaned_dir = cleaning.clean_json_files(
        spark, str(tmp_path / "in"), rates, str(tmp_path / "out"), MONDAY
    )
    assert collect_sorted(read_cleaned(spark, cleaned_dir), "vacancy_id") == [
        (1,),
        (1,),
        (2,),
        (3,),
    ]
    problems = map(json.loads, read_output_lines(tmp_path / "out" / "_problems"))
    assert {
        row["path"].partition("/in/")[2]: (row["problem"], row["damaged_lines"])
        for row in problems
    } == {
        "_b/lines.json": ("damaged", 2),
        "cut.json": ("damaged", 1),
        "c d/zero.json": ("blank", 0),
        "white.json": ("blank", 0),
    }


def test_warehouse_surrogate_keys_are_stable_and_interrupted_load_is_retryable(
    spark, rates, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    tuesday_records = [
        make_vacancy(dump_date=TUESDAY, name="", salary=make_salary(0, 0)),
        make_vacancy(dump_date=TUESDAY, salary=make_salary(0, 50_000)),
    ]
    raw_df = make_raw_df(spark, [make_vacancy(), make_vacancy(), *tuesday_records])
    warehouse.load(raw_df.where(F.col("dump_date") == MONDAY), rates)
    initial_keys = set(
        collect_sorted(warehouse.members(), "dimension", "member", "member_key")
    )

    def write_then_fail(*args):
        append_by_day(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("vacancyflow.jobs.warehouse.append_by_day", write_then_fail)
        warehouse.load(raw_df, rates)
    assert warehouse.facts().count() == 1
    for _ in range(2):
        warehouse.load(raw_df, rates)
    members = collect_sorted(warehouse.members())
    assert (
        initial_keys < {row[:3] for row in members}
        and len({(row[0], row[2]) for row in members}) == 4
    )
    assert [row[:2] + row[3:] for row in members] == [
        ("employer", "Acme", 1, MONDAY, 3, pytest.approx(200_000 / 3)),
        ("region", "Москва", 1, MONDAY, 3, pytest.approx(200_000 / 3)),
        ("title", "", 2, TUESDAY, 1, 0),
        ("title", "Data Engineer", 1, MONDAY, 2, 100_000),
    ]


@pytest.fixture(scope="module")
def fed_in_batches(spark, awkward_dir, tmp_path_factory):
    raw_df = inputs.read_full_records(spark, awkward_dir)
    rates = inputs.rates(spark, awkward_dir)
    dump_date = F.col("dump_date")
    early_cutoff = awkward.DUMP_DAYS[3]
    late_cutoff = awkward.DUMP_DAYS[8]
    first_df = raw_df.where(dump_date < early_cutoff)
    second_df = raw_df.where(dump_date.between(early_cutoff, late_cutoff))
    third_df = raw_df.where(dump_date > late_cutoff)
    root = tmp_path_factory.mktemp("incremental")

    def build_current_vacancies():
        table = CurrentVacancies(spark, str(root / "current"))
        for batch_df in (third_df, first_df, third_df, second_df):
            table.merge(batch_df)
        return table.read().toArrow()

    def build_salary_mart():
        table = IncrementalSalaryMart(spark, str(root / "mart"))
        for batch_df in (first_df, second_df, first_df, third_df):
            table.apply(batch_df, rates)
        return table.history().toArrow(), table.read().toArrow()

    return list(
        run_concurrently(
            lambda build: build(), [build_current_vacancies, build_salary_mart]
        ).values()
    )


def test_current_vacancies_upsert_is_idempotent_and_order_independent(
    fed_in_batches, awkward_dir
):
    assert_same_table(
        fed_in_batches[0].result(),
        run_sql(awkward_dir, load_sql_definitions()["upsert_current_vacancies"]),
    )


def test_incremental_mart_matches_full_rebuild_despite_replayed_batch(
    fed_in_batches, awkward_dir
):
    history, mart = fed_in_batches[1].result()
    assert_same_table(
        history, run_sql(awkward_dir, load_sql_definitions()["incremental_salary_mart"])
    )
    assert_same_table(
        mart, run_sql(awkward_dir, load_sql_definitions()["stream_salary_mart"])
    )


def test_incremental_run_interrupted_before_final_write_is_retryable(
    spark, rates, tmp_path, monkeypatch
):
    mart = IncrementalSalaryMart(spark, str(tmp_path))
    dump_df = make_raw_df(spark, [make_vacancy(), make_vacancy(id="2")])

    def fail_upsert(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        mart.apply(dump_df, rates)
    assert mart.history().isEmpty()
    mart.apply(dump_df, rates)
    assert collect_sorted(mart.history(), "new_rows", "demand_count") == [(2, 2)]
