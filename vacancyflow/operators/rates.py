"""Parse the bank's XML rate sheets and look up exchange rates, in roubles per currency unit."""

import logging
from datetime import date
from xml.etree import ElementTree

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancyflow.functions.money import unit_rate
from vacancyflow.functions.times import dates_between
from vacancyflow.operators.skew import join_lookup
from vacancyflow.storage import materialize

log = logging.getLogger(__name__)

# The cleaning job converts all salaries at this date's rates to keep them comparable across days.
DEFAULT_RATE_DATE = date(2023, 10, 1)
# Fallback rate for currencies missing from the sheet, including the rouble itself.
DEFAULT_RATE = 1.0

# Rate sheet format: encoding, entry tag, and the child tags for currency code, number of units and price.
ENCODING = "windows-1251"
ENTRY_TAG = "Valute"
ENTRY_FIELDS = {"currency": "CharCode", "nominal": "Nominal", "value": "Value"}

MAX_BROADCAST_CURRENCIES = 10_000


class MissingRatesError(LookupError):
    """Raised when no rate sheet exists for the requested date."""


def _parse_sheet_entries(body: Column | str) -> Column:
    """Parse a sheet's entries in document order, returning null for malformed XML.

    Spark's XML functions cannot decode this encoding or find elements at arbitrary depth in a potentially
    malformed document. The parser is a closure so that it is serialized to executors by value.
    """

    def get_field_text(entry: ElementTree.Element, tag: str) -> str | None:
        child = entry.find("{*}" + tag)
        return None if child is None else "".join(child.itertext())

    def parse_document(document: bytes) -> list[dict] | None:
        try:
            root = ElementTree.fromstring(document.decode(ENCODING, errors="replace"))
        except ElementTree.ParseError:
            return None
        entries = (
            element
            for element in root.iter()
            if element.tag.rpartition("}")[2] == ENTRY_TAG
        )
        return [
            {name: get_field_text(entry, tag) for name, tag in ENTRY_FIELDS.items()}
            for entry in entries
        ]

    @F.pandas_udf("array<struct<currency: string, nominal: string, value: string>>")
    def parse(documents: pd.Series) -> pd.Series:
        return documents.map(parse_document)

    return parse(body)


def parse_rate_entries(documents: DataFrame) -> DataFrame:
    """Return one row per sheet entry with its `rate`. A sheet without entries yields one row of null entry fields.

    `decisive` flags the first entry for each currency, which takes precedence even if it is malformed
    and a later one is valid.
    """
    sheets = documents.select(
        "rate_date", _parse_sheet_entries("body").alias("entries")
    )
    entries = sheets.selectExpr(
        "rate_date",
        "entries IS NOT NULL AS well_formed",
        "entries.currency AS codes",
        "posexplode_outer(entries)",
    )
    return entries.select(
        "rate_date",
        "well_formed",
        F.col("pos").alias("position"),
        "col.*",
        unit_rate(F.col("col.value"), F.col("col.nominal")).alias("rate"),
        F.expr(
            "col.currency != '' AND array_position(codes, col.currency) = pos + 1"
        ).alias("decisive"),
    )


def first_rate_per_currency(entries: DataFrame) -> DataFrame:
    """Select the first (`rate_date`, `currency`, `rate`) per sheet and currency from `parse_rate_entries` output."""
    return entries.where("decisive").select("rate_date", "currency", "rate")


def read_rates(documents: DataFrame) -> DataFrame:
    """Return (`rate_date`, `currency`, `rate`) for all sheets, with a null rate for unparseable entries."""
    return first_rate_per_currency(parse_rate_entries(documents))


def rate_problems(entries: DataFrame) -> DataFrame:
    """Report invalid sheets and entries in the output of `parse_rate_entries`."""
    problem_sql = """CASE WHEN NOT well_formed THEN 'malformed_document'
                      WHEN position IS NULL THEN 'no_entries'
                      WHEN coalesce(currency, '') = '' THEN 'no_code'
                      WHEN rate IS NULL THEN 'unreadable_rate' END AS problem"""
    validated = entries.selectExpr(
        "rate_date", problem_sql, "position", "currency", "nominal", "value"
    )
    return validated.where("problem IS NOT NULL")


def get_rates_for_date(
    documents: DataFrame, rate_date: date = DEFAULT_RATE_DATE
) -> DataFrame:
    """Return (`currency`, `rate`) for `rate_date`, with a broadcast hint if the sheet is small enough.

    The sheet is read eagerly so that a missing sheet fails the job before any output is overwritten.
    """
    entries = parse_rate_entries(documents.where(F.col("rate_date") == rate_date))
    entry_rows = entries.select("well_formed", "decisive", "currency", "rate").take(
        MAX_BROADCAST_CURRENCIES + 1
    )
    if not entry_rows:
        raise MissingRatesError(f"there is no rate sheet for {rate_date}")
    if len(entry_rows) > MAX_BROADCAST_CURRENCIES:
        return first_rate_per_currency(entries).drop("rate_date")
    if not entry_rows[0].well_formed:
        log.warning(
            "the rate sheet for %s is unreadable, so all salaries pass as roubles",
            rate_date,
        )
    rates = [
        {"currency": entry.currency, "rate": entry.rate}
        for entry in entry_rows
        if entry.decisive
    ]
    table = pa.Table.from_pylist(
        rates, pa.schema({"currency": pa.string(), "rate": pa.float64()})
    )
    return F.broadcast(documents.sparkSession.createDataFrame(table))


def attach_rate(
    df: DataFrame, rates: DataFrame, default: float = DEFAULT_RATE
) -> DataFrame:
    """Add `rate` by exact match on `currency`, falling back to `default` when no rate is available."""
    return df.join(rates, "currency", "left").withColumn(
        "rate", F.coalesce("rate", F.lit(default))
    )


def attach_rate_as_of(df: DataFrame, rates: DataFrame, day: Column) -> DataFrame:
    """Add the latest non-null `rate` for each row's `currency` on or before `day`, along with its `rate_date`.

    Exploding each rate into one row per day of its validity period turns the as-of join into an equi-join.
    Days after the latest sheet are clamped to that sheet's date.
    """
    valid_rates = materialize(rates.where("rate IS NOT NULL"))
    max_rate_date = F.lit(valid_rates.agg(F.max("rate_date")).first()[0]).cast("date")
    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    periods = valid_rates.withColumn(
        "until", F.coalesce(F.date_sub(next_rate_date, 1), max_rate_date)
    )
    daily_rates = periods.withColumn(
        "rate_day", F.explode(dates_between("rate_date", "until"))
    ).drop("until")
    joined = join_lookup(
        df.withColumn("rate_day", F.least(day, max_rate_date)),
        daily_rates,
        ["currency", "rate_day"],
        "left",
    )
    return joined.drop("rate_day").withColumn(
        "rate", F.coalesce("rate", F.lit(DEFAULT_RATE))
    )
