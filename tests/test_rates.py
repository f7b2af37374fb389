from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    RATE_DATE,
    RATES_XML,
    make_rate_entry,
    make_df,
    make_rates_xml,
    collect_sorted,
)
from vacancyflow import schemas
from vacancyflow.jobs.ingestion import load_rates
from vacancyflow.operators import rates as operators
from vacancyflow.sources.files import read_rate_file

FIRST_ENTRIES = [("BAD", None), ("EUR", 103.25), ("KZT", 0.25), ("USD", 96.5)]


def documents(spark, *bodies):
    return make_df(
        spark,
        [(date(2023, 10, day), body) for day, body in enumerate(bodies, 1)],
        schemas.RATE_DOCUMENTS,
    )


def test_keeps_first_entry_per_currency_even_if_malformed(rates):
    assert collect_sorted(rates) == FIRST_ENTRIES


def test_reads_rates_from_xml_file(spark, tmp_path):
    (tmp_path / "rates.xml").write_bytes(RATES_XML)
    assert (
        collect_sorted(
            operators.get_rates_for_date(
                read_rate_file(spark, str(tmp_path / "rates.xml"), RATE_DATE)
            )
        )
        == FIRST_ENTRIES
    )


def test_load_rates_parses_nested_entries_and_reports_errors(spark, tmp_path):
    nested_xml = f"<a><b>{make_rate_entry('РУБ', '2', '3')}</b></a><!-- {make_rate_entry('OFF', '1', '1')} -->"
    # The malformed documents are synthetic test data.
    xml_docs = [
        make_rates_xml(
            nested_xml, make_rate_entry("", "1", "1"), make_rate_entry("NIL", "0", "1")
        ),
        RATES_XML[:-3],
        RATES_XML + b"<more/>",
        make_rates_xml(),
    ]
    rates_df = load_rates(documents(spark, *xml_docs), str(tmp_path / "problems"))
    assert collect_sorted(rates_df, "currency", "rate") == [("NIL", None), ("РУБ", 1.5)]
    assert collect_sorted(
        spark.read.json(str(tmp_path / "problems")), "rate_date", "problem"
    ) == [
        ("2023-10-01", "no_code"),
        ("2023-10-01", "unreadable_rate"),
        ("2023-10-02", "malformed_document"),
        ("2023-10-03", "malformed_document"),
        ("2023-10-04", "no_entries"),
    ]


def test_missing_document_raises_and_malformed_document_warns(spark, caplog):
    with pytest.raises(operators.MissingRatesError, match="2023-10-09"):
        operators.get_rates_for_date(documents(spark, RATES_XML), date(2023, 10, 9))
    assert operators.get_rates_for_date(documents(spark, b"unavailable")).isEmpty()
    assert "unreadable" in caplog.text


def test_rates_are_unchanged_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(operators, "MAX_BROADCAST_CURRENCIES", 2)
    assert (
        collect_sorted(operators.get_rates_for_date(documents(spark, RATES_XML)))
        == FIRST_ENTRIES
    )


def test_attach_rate_preserves_all_rows(spark, rates):
    df = make_df(
        spark, [("USD",), ("USD",), ("usd",), ("BAD",), (None,)], "currency string"
    )
    expected = [("BAD", 1.0), ("USD", 96.5), ("USD", 96.5), ("usd", 1.0), (None, 1.0)]
    assert collect_sorted(operators.attach_rate(df, rates)) == expected


def test_as_of_join_uses_latest_valid_rate(spark):
    rate_rows = [
        (date(2023, 10, day), "USD", rate)
        for day, rate in [(2, 90.0), (4, None), (6, 95.0)]
    ]
    days_df = make_df(
        spark,
        [("USD", date(2023, 10, day)) for day in (1, 2, 5, 6, 31)],
        "currency string, day date",
    )
    rates_df = make_df(spark, rate_rows, "rate_date date, currency string, rate double")
    result_df = operators.attach_rate_as_of(days_df, rates_df, F.col("day")).orderBy(
        "day"
    )
    assert [row.rate for row in result_df.collect()] == [1.0, 90.0, 90.0, 95.0, 95.0]
