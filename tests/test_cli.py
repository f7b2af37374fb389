import json

import pytest

from tests.builders import (
    MONDAY,
    RATES_XML,
    as_json,
    make_salary,
    collect_sorted,
    make_vacancy,
)
from vacancyflow.cli import main
from vacancyflow.jobs.incremental import CurrentVacancies
from vacancyflow.jobs.ingestion import landing_table
from vacancyflow.plans.catalog import QUERIES
from vacancyflow.sinks.files import write_table
from vacancyflow.sources.files import read_cleaned
from vacancyflow.streaming.records import DumpIngestion


@pytest.fixture
def run(spark, tmp_path, awkward_dir):
    (tmp_path / "rates.xml").write_bytes(RATES_XML)
    return lambda command: main(command.format(tmp=tmp_path, data=awkward_dir).split())


@pytest.fixture
def collector(tmp_path):
    collector_dir = tmp_path / "collectors" / "north"
    collector_dir.mkdir(parents=True)
    records = [
        make_vacancy(salary=make_salary(1000, 3000, "USD")),
        make_vacancy(id="2", name='Аналитик "BI"\n'),
    ]
    (collector_dir / f"{MONDAY}_vacancies.json").write_text(
        as_json(records * 2), encoding="utf-8"
    )
    (collector_dir / f"{MONDAY}_vacancies.json.bak").write_text(
        as_json(records), encoding="utf-8"
    )
    return collector_dir


def test_publish_builds_mart_from_clean_output(spark, run, tmp_path, collector, capsys):
    dump_path = collector / f"{MONDAY}_vacancies.json"
    run(
        f"clean --input {dump_path} --rates {{tmp}}/rates.xml --output {{tmp}}/c --run-date {MONDAY}"
    )
    run(
        f"publish --input {{tmp}}/c --run-date {MONDAY} --target {{tmp}}/m --marts average_salary_by_city_profession"
    )
    mart_df = spark.read.parquet(
        str(tmp_path / "m" / "average_salary_by_city_profession")
    )
    assert collect_sorted(mart_df) == [
        ("Data Engineer", "Москва", 193_000),
        ('Аналитик "BI"\n', "Москва", 150_000),
    ]
    assert "193000.0" in capsys.readouterr().out


def test_ingest_processes_each_file_once_including_late_arrivals(
    spark, run, tmp_path, collector
):
    run("ingest --input {tmp}/collectors --output {tmp}/landed")
    (collector / "2023-09-01_vacancies.json").write_text(
        json.dumps([make_vacancy()], indent=2)
    )
    run("ingest --input {tmp}/collectors --output {tmp}/landed")
    landed_files_df = DumpIngestion(spark, str(tmp_path / "landed")).landed_files()
    assert collect_sorted(landed_files_df, "record_count", "vacancy_count") == [
        (1, 1),
        (4, 2),
    ]


def test_merge_reads_landed_files_and_rejects_output_inside_input_dir(
    spark, run, tmp_path, collector
):
    with pytest.raises(SystemExit, match="outside"):
        run(
            "merge --input {tmp}/collectors --output {tmp}/collectors/merged --report {tmp}/report"
        )
    run("land --input {tmp}/collectors --output {tmp}/landing")
    run("merge --input {tmp}/landing --output {tmp}/merged --report {tmp}/report")
    assert collect_sorted(spark.read.json(str(tmp_path / "merged")), "id") == [
        ("1",),
        ("1",),
        ("2",),
        ("2",),
    ]


def test_empty_files_and_underscore_prefixed_dirs_are_not_skipped(
    spark, run, tmp_path, collector
):
    (collector / "_south").mkdir()
    (collector / "_south" / f"{MONDAY}_vacancies.json").write_text(
        as_json([make_vacancy()]), encoding="utf-8"
    )
    empty_file = collector / "2023-10-03_vacancies.json"
    empty_file.touch()
    run("land --input {tmp}/collectors --output {tmp}/landing")
    assert landing_table(spark, str(tmp_path / "landing")).read().count() == 3
    run("merge --input {tmp}/collectors --output {tmp}/merged --report {tmp}/report")
    run("ingest --input {tmp}/collectors --output {tmp}/landed")
    assert spark.read.text(str(tmp_path / "merged")).count() == 5
    assert DumpIngestion(spark, str(tmp_path / "landed")).read().count() == 5
    for report_dir in ("report", "landed/blank"):
        assert collect_sorted(spark.read.json(str(tmp_path / report_dir)), "path") == [
            (f"file:{empty_file}",)
        ]


def test_archive_can_be_used_as_restore_and_backfill_input(
    spark, run, tmp_path, collector
):
    with pytest.raises(SystemExit, match="holds no archive"):
        run("restore --input {tmp}/archive --output {tmp}/history")
    run("archive --input {tmp}/collectors --output {tmp}/archive")
    run("verify --input {tmp}/archive --report {tmp}/faults")
    run(f"restore --input {{tmp}}/archive --output {{tmp}}/history --last {MONDAY}")
    assert collect_sorted(spark.read.json(str(tmp_path / "history")), "id") == [
        ("1",),
        ("1",),
        ("2",),
        ("2",),
    ]
    run(
        "backfill --input {tmp}/archive --rates {tmp}/rates.xml --output {tmp}/cleaned --report {tmp}/report"
    )
    cleaned_df = read_cleaned(spark, str(tmp_path / "cleaned"), filed_by="dump_date")
    assert collect_sorted(cleaned_df, "vacancy_id", "average_salary") == [
        (1, 193_000),
        (2, 150_000),
    ]


def test_extract_handles_merged_and_single_logs_consistently(spark, run, tmp_path):
    run(
        "merge-logs --logs north={data}/search_pages.parquet south={data}/search_pages.parquet --output {tmp}/log"
    )
    run("extract --input {tmp}/log --output {tmp}/both --report {tmp}/failed")
    run(
        "extract --input {data}/search_pages.parquet --output {tmp}/one --report {tmp}/failed"
    )
    single_log_rows, merged_log_rows = (
        collect_sorted(spark.read.text(str(tmp_path / name)))
        for name in ("one", "both")
    )
    assert merged_log_rows == sorted(single_log_rows * 2, key=repr)


def test_versions_lists_and_rolls_back_overwritten_table(spark, run, tmp_path, capsys):
    for row_count in (2, 5):
        write_table(spark.range(row_count), str(tmp_path / "mart"))
    run("versions --table {tmp}/mart")
    _, version = capsys.readouterr().out.split()
    run(f"versions --table {{tmp}}/mart --roll-back {version}")
    assert spark.read.parquet(str(tmp_path / "mart")).count() == 2


def test_land_succeeds_with_empty_input_dir(spark, run, tmp_path):
    (tmp_path / "collectors").mkdir()
    run("land --input {tmp}/collectors --output {tmp}/landing")
    assert landing_table(spark, str(tmp_path / "landing")).read().isEmpty()


def test_clean_exits_before_writing_when_exchange_rates_are_missing(run, tmp_path):
    input_args = "--input {data}/raw_vacancies.parquet --input-format parquet --rates {data}/rate_documents.parquet"
    with pytest.raises(SystemExit, match="no rate sheet for 2020-01-01"):
        run(
            f"clean {input_args} --rate-date 2020-01-01 --output {{tmp}}/cleaned --run-date {MONDAY}"
        )
    assert not (tmp_path / "cleaned").exists()


def test_saved_model_scores_later_dump(spark, run, tmp_path):
    run(
        "train role --input {data}/raw_vacancies.parquet --model {tmp}/model --days 2023-09-25 2023-09-26"
    )
    run(
        "score role --input {data}/raw_vacancies.parquet --model {tmp}/model --output {tmp}/roles --days 2023-11-24"
    )
    assert set(
        collect_sorted(spark.read.parquet(str(tmp_path / "roles")), "predicted_role")
    ) == {("301",), ("308",)}


def test_backfill_processes_only_files_in_date_range(run, tmp_path, collector):
    for dump_date in ("2023-09-30", "2023-10-01", "2023-10-03"):
        (collector / f"{dump_date}_vacancies.json").write_text(
            json.dumps([make_vacancy()])
        )
    path_args = "--input {tmp}/collectors --rates {tmp}/rates.xml --output {tmp}/cleaned --report {tmp}/report"
    run(f"backfill {path_args} --first 2023-10-01 --last {MONDAY}")
    partitions = sorted(
        partition_dir.name for partition_dir in (tmp_path / "cleaned").glob("*=*")
    )
    assert partitions == ["dump_date=2023-10-01", f"dump_date={MONDAY}"]


def test_update_applies_selected_days_to_stored_table(spark, run, tmp_path):
    run(
        "update current --input {data}/raw_vacancies.parquet --output {tmp}/current --days 2023-09-26"
    )
    current_df = CurrentVacancies(spark, str(tmp_path / "current")).read()
    assert {str(row.last_seen) for row in current_df.collect()} == {"2023-09-26"}


def test_queries_are_listed_and_run_by_name(spark, run, tmp_path, capsys):
    run("list")
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    run("query experience_years --data {data} --output {tmp}/labels")
    assert ("Нет опыта", "0") in collect_sorted(
        spark.read.parquet(str(tmp_path / "labels")), "label", "experience"
    )
