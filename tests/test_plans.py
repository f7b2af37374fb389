"""Test physical plan properties that affect scalability, such as shuffles, broadcasts and pushdown."""

import re

import pytest

from tests.builders import make_df, collect_sorted
from vacancyflow.jobs import ingestion
from vacancyflow.models import effects
from vacancyflow.operators import marts
from vacancyflow.operators.dump_files import validate_files
from vacancyflow.operators.skew import BROADCAST_BYTES_SETTING
from vacancyflow.plans import inputs
from vacancyflow.reports import demand, employers, sketches
from vacancyflow.sinks.batches import AppendTable, KeyedTable


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_salary_mart_uses_two_shuffles_broadcast_join_and_no_python_udfs(
    spark, awkward_dir, plan_of
):
    plan = plan_of(
        marts.average_salary_by_city_profession(inputs.cleaned(spark, awkward_dir))
    )
    assert count_shuffles(plan) == 2
    assert "BroadcastHashJoin" in plan
    assert not re.search("Python|Pandas|SortMergeJoin|SortAggregate", plan)


def test_incomplete_record_filter_is_pushed_down(spark, awkward_dir, plan_of):
    assert re.search(
        r"PushedFilters: .*IsNotNull\(salary.to\)",
        plan_of(inputs.cleaned(spark, awkward_dir)),
    )


def test_publication_timestamp_is_parsed_once(spark, awkward_dir, plan_of):
    for df in (
        inputs.cleaned(spark, awkward_dir),
        demand.activity_by_hour(inputs.read_raw_vacancies(spark, awkward_dir)),
    ):
        assert plan_of(df).count("T00:00:00Z") == 1


def test_report_uses_nested_schema_pruning(spark, awkward_dir, plan_of):
    plan = plan_of(
        employers.concentration(inputs.read_raw_vacancies(spark, awkward_dir))
    )
    assert (
        "ReadSchema: struct<id:string,employer:struct<id:string>,area:struct<name:string>>"
        in plan
    )


def get_shuffle_inputs(plan: str) -> list[str]:
    """Return the Input line of each shuffle Exchange in a formatted plan."""
    return re.findall(r"^\(\d+\) Exchange\n(Input .*)", plan, re.MULTILINE)


@pytest.fixture
def no_automatic_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_extract_dumps_shuffles_page_bodies_once(
    no_automatic_broadcasts, awkward_dir, plan_of, monkeypatch
):
    no_automatic_broadcasts.conf.set(BROADCAST_BYTES_SETTING, "300")
    write_plans = []
    monkeypatch.setattr(
        "vacancyflow.sinks.files._write_folders",
        lambda df, *_: write_plans.append(plan_of(df)),
    )
    monkeypatch.setattr(ingestion, "write_report", lambda *_: None)
    pages_df = no_automatic_broadcasts.read.parquet(
        f"{awkward_dir}/search_pages.parquet"
    )
    ingestion.extract_dumps(pages_df, "dumps", "report")
    assert (
        len(
            [
                line
                for line in get_shuffle_inputs(*write_plans)
                if re.search("body#|max#|record#", line)
            ]
        )
        == 1
    )


def test_landing_does_not_shuffle_file_contents(
    no_automatic_broadcasts, awkward_dir, plan_of, tmp_path
):
    files_df = inputs.dump_files(no_automatic_broadcasts, awkward_dir)
    ingestion.land_dumps(files_df.limit(3), str(tmp_path))
    landing_table = ingestion.landing_table(files_df.sparkSession, str(tmp_path))
    assert not count_shuffles(
        plan_of(ingestion.find_new_dumps(files_df, landing_table))
    )


def test_dump_validation_runs_only_for_report(spark, awkward_dir, plan_of, tmp_path):
    files_df = inputs.dump_files(spark, awkward_dir)
    assert "damage" in plan_of(validate_files(files_df))
    assert "damage" not in plan_of(
        ingestion.parse_valid_dumps(files_df, str(tmp_path / "report"))
    )


def test_state_lookup_does_not_shuffle_state_when_keys_exceed_broadcast_limit(
    no_automatic_broadcasts, plan_of, tmp_path
):
    session = no_automatic_broadcasts
    schema = "key bigint, payload bigint"
    session.conf.set(BROADCAST_BYTES_SETTING, "10")
    append_table = AppendTable(
        session, str(tmp_path / "ledger"), schema, lookup_by=("key",)
    )
    keyed_table = KeyedTable(
        session, str(tmp_path / "keyed"), schema, ("key",), lookup_by=("key",)
    )
    for batch_id in (0, 1):
        append_table.write(
            make_df(session, [(key, batch_id) for key in range(50)], schema), batch_id
        )
    keyed_table.upsert(append_table.read(before=1), 0)
    session.conf.set("spark.sql.shuffle.partitions", "7")
    for table, payloads in ((append_table, (0, 1)), (keyed_table, (0,))):
        matched_df = table.read(matching=session.range(45, 60).toDF("key"))
        assert not [
            line
            for line in get_shuffle_inputs(plan_of(matched_df))
            if "payload" in line
        ]
        assert collect_sorted(matched_df) == [
            (key, payload) for key in range(45, 50) for payload in payloads
        ]


def test_heavy_hitters_are_merged_in_two_stages(spark, awkward_dir, plan_of):
    assert (
        count_shuffles(
            plan_of(
                sketches.find_heavy_hitters(
                    inputs.read_raw_vacancies(spark, awkward_dir)
                )
            )
        )
        == 2
    )


def test_solver_iteration_does_not_shuffle_cells_by_title(
    spark, awkward_dir, plan_of, monkeypatch
):
    def raise_with_plan(_, state_df):
        raise InterruptedError(plan_of(state_df))

    monkeypatch.setattr(effects.Passes, "store", raise_with_plan)
    with pytest.raises(InterruptedError, match="Window") as exc_info:
        effects.fit_title_and_region_effects(inputs.cleaned(spark, awkward_dir))
    assert not [
        line for line in get_shuffle_inputs(str(exc_info.value)) if "title" in line
    ]


def test_top_n_applies_partial_limit_before_shuffle(spark, awkward_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(demand.top_titles(inputs.read_raw_vacancies(spark, awkward_dir))),
    )
