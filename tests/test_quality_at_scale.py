"""Test that raw data quality reports return exact results while limiting shuffle and task sizes."""

import re

from pyspark.sql import functions as F

from tests.builders import (
    MONDAY,
    make_salary,
    make_raw_df,
    collect_sorted,
    make_vacancy,
)
from vacancyflow.reports import quality


def describe_shuffles(df, capsys) -> str:
    """Return the input columns and partitioning of each shuffle in the physical plan."""
    df.explain("formatted")
    return "\n".join(
        re.findall(
            r"^\(\d+\) Exchange\n(.*\n.*)", capsys.readouterr().out, re.MULTILINE
        )
    )


def test_finds_conflicting_duplicates_without_shuffling_full_records(spark, capsys):
    swapped_snippets = [{"requirement": "a"}, {"responsibility": "a"}]
    records = [
        make_vacancy(),
        make_vacancy(),
        make_vacancy(name=None),
        make_vacancy(id="2"),
        make_vacancy(id="2"),
        make_vacancy(id=""),
    ]
    raw_df = make_raw_df(
        spark,
        records
        + [make_vacancy(id="3", snippet=snippet) for snippet in swapped_snippets],
    )
    conflicts_df = quality.find_conflicting_duplicates(raw_df)
    assert not re.search(
        r"(snippet|name|professional_roles)#\d+\b",
        describe_shuffles(conflicts_df, capsys),
    )
    assert collect_sorted(conflicts_df) == [
        (MONDAY, "1", 3, 2, "name"),
        (MONDAY, "3", 2, 2, "snippet"),
    ]
    assert collect_sorted(
        quality.find_conflicting_duplicates(
            raw_df.withColumn("dump_date", F.lit(None).cast("date"))
        )
    ) == [(None, *row[1:]) for row in collect_sorted(conflicts_df)]


def test_profile_scales_partitions_with_value_count_and_stays_exact(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr(quality, "_VALUES_PER_TASK", 2, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    raw_df = make_raw_df(
        session,
        [
            make_vacancy(id=str(n), name=[None, "", "a", "A", "😀a "][n % 5])
            for n in range(100)
        ],
    )
    profile_df = quality.profile_fields(raw_df, ["id", "name"])
    assert re.search(
        r"value#\d+, 100\), REPARTITION_BY_NUM", describe_shuffles(profile_df, capsys)
    )
    assert collect_sorted(profile_df) == [
        (MONDAY, "id", 100, 0, 0, 100, 2),
        (MONDAY, "name", 100, 20, 20, 4, 3),
    ]


def test_funnel_deduplicates_on_all_fields_without_shuffling_full_records(
    spark, rates, capsys
):
    snippets = [
        {"requirement": "a"},
        {"requirement": "a"},
        {"responsibility": "a"},
        {},
        None,
    ]
    records = [make_vacancy(snippet=snippet) for snippet in snippets] + [
        make_vacancy(salary=make_salary(1, None)),
        make_vacancy(name=None),
    ]
    raw_df = make_raw_df(spark, records)
    funnel_df = quality.cleaning_funnel(raw_df, rates)
    assert not re.search(
        "(snippet|name|professional_roles)#", describe_shuffles(funnel_df, capsys)
    )
    assert collect_sorted(funnel_df) == [(MONDAY, 7, 6, 4, 1, 4 / 6)]

    maps_expr = "explode(array(map('a', 1, 'b', NULL), map('b', NULL, 'a', 1), map('a', NULL, 'b', 1)))"
    with_maps_df = raw_df.withColumn("extra", F.expr(maps_expr))
    assert collect_sorted(quality.cleaning_funnel(with_maps_df, rates)) == [
        (MONDAY, 21, 12, 8, 2, 4 / 6)
    ]
