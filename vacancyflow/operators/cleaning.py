"""Transform raw vacancy records into the flat, 13-column cleaned table with salaries in roubles."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancyflow import schemas
from vacancyflow.functions.canonical_json import canonical_json
from vacancyflow.functions.evaluation import with_pushdown_barrier
from vacancyflow.functions.hashing import row_fingerprint
from vacancyflow.functions.json_text import canonical_fingerprint, parse_record
from vacancyflow.functions.money import (
    is_positive_finite,
    salary_midpoint,
    to_base_currency,
)
from vacancyflow.functions.text import experience_years, vacancy_id
from vacancyflow.functions.times import calendar_parts, parse_iso_timestamp
from vacancyflow.operators.rates import attach_rate

# Metadata columns holding the crawl date. They are not part of the record itself.
CRAWL_DATES = ("dump_date", "run_date")

# Maps flattened column names to source field paths, for the fields used in cleaning.
FLAT_FIELDS = {
    "id": "id",
    "name": "name",
    "employer_name": "employer.name",
    "region_name": "area.name",
    "salary_from": "salary.`from`",
    "salary_to": "salary.`to`",
    "currency": "salary.currency",
    "experience_label": "experience.name",
    "employment": "employment.name",
    "published_at": "published_at",
}

# The condition that rejects a row, per cleaned column. The `publish_date` check also covers the calendar columns.
_FAILURE_CONDITIONS = {
    "vacancy_id": "vacancy_id IS NULL",
    "vacancy_name": "vacancy_name IS NULL",
    "employer_name": "employer_name IS NULL",
    "region_name": "region_name IS NULL",
    "average_salary": "average_salary IS NULL OR isnan(average_salary)",
    "experience": "experience IS NULL",
    "employment": "employment IS NULL",
    "publish_date": "published_ts IS NULL",
}


def require_fields(raw: DataFrame) -> DataFrame:
    """Return `raw` unchanged, or raise `SchemaError` if its schema lacks a required field."""
    missing = schemas.missing_fields(raw.schema, schemas.REQUIRED_FIELDS)
    if missing:
        raise schemas.SchemaError(
            f"the raw records lack these fields: {', '.join(missing)}"
        )
    return raw


def record_fields(raw: DataFrame) -> list[str]:
    """Return the record's column names, excluding the crawl dates."""
    return [name for name in raw.columns if name not in CRAWL_DATES]


def with_fingerprint(raw: DataFrame) -> DataFrame:
    """Add a `fingerprint` column that hashes all record fields."""
    return raw.withColumn(
        "fingerprint",
        row_fingerprint([raw.schema[name] for name in record_fields(raw)]),
    )


def parse_records(records: DataFrame, integers_as_text: bool = False) -> DataFrame:
    """Replace the JSON string in `record` with the required fields and a `fingerprint`.

    The fingerprint covers all other fields, known or not, for deduplication. Both are derived from the
    canonical JSON, so records with equal values produce identical rows regardless of formatting.
    """
    canonical = records.withColumn(
        "record", with_pushdown_barrier(canonical_json("record"))
    )
    fields = F.inline(F.array(parse_record("record", schemas.REQUIRED_FIELDS)))
    fingerprint = canonical_fingerprint(F.col("record"), integers_as_text)
    return (
        canonical.select("*", fields)
        .withColumn("fingerprint", fingerprint)
        .drop("record")
    )


def flatten_vacancy(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the `keep` columns and `FLAT_FIELDS` with their values unchanged. A null parent struct yields null."""
    return raw.selectExpr(
        *keep, *(f"{path} AS {name}" for name, path in FLAT_FIELDS.items())
    )


def extract_main_fields(dumps: DataFrame, date_col: str) -> DataFrame:
    """Extract ID, title, employer, region, salary and publication time from each JSON `record`, keeping `date_col`."""
    parsed = dumps.select(
        date_col, F.inline(F.array(parse_record("record", schemas.REQUIRED_FIELDS)))
    )
    return flatten_vacancy(parsed, [date_col]).drop("experience_label", "employment")


def dedup_raw(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate records on all fields. Crawl dates are dropped unless listed in `per`."""
    return raw.drop(*(name for name in CRAWL_DATES if name not in per)).distinct()


def _to_roubles(amount: Column) -> Column:
    return to_base_currency(amount, F.col("rate"))


def normalize_salary(
    raw: DataFrame, rates: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten records and add the exchange `rate` and two salary columns in roubles.

    `average_salary` requires both bounds, as in the cleaned table; `lenient_salary` requires only one.
    """
    return attach_rate(flatten_vacancy(raw, keep), rates).withColumns(
        {
            "average_salary": _to_roubles(salary_midpoint("salary_from", "salary_to")),
            "lenient_salary": _to_roubles(
                salary_midpoint("salary_from", "salary_to", "use")
            ),
        }
    )


# Cached because building these expressions from Python takes longer than planning a query with them.
@cache
def _parsed_fields(one_sided: str) -> tuple[Column, ...]:
    return (
        vacancy_id(F.col("id")).alias("vacancy_id"),
        experience_years(F.col("experience_label")).alias("experience"),
        parse_iso_timestamp("published_at").alias("published_ts"),
        salary_midpoint("salary_from", "salary_to", one_sided).alias("amount"),
    )


@cache
def _final_columns(zone: str) -> tuple[Column, ...]:
    return (
        F.col("name").alias("vacancy_name"),
        F.col("published_at").alias("publish_date"),
        _to_roubles(F.col("amount")).alias("average_salary"),
        *calendar_parts("published_ts", zone),
    )


def derive_cleaned(
    raw: DataFrame,
    rates: DataFrame,
    keep: Sequence[str] = (),
    zone: str = "UTC",
    one_sided: str = "drop",
) -> DataFrame:
    """Derive the 13 cleaned columns for every record, with null where a value cannot be derived.

    The flattened fields, `published_ts` and the unconverted `amount` are retained. Strings are parsed
    before the join, so that filters on the cleaned columns cannot make Spark parse them again.
    """
    parsed = flatten_vacancy(raw, keep).select("*", *_parsed_fields(one_sided))
    return attach_rate(parsed, rates).select("*", *_final_columns(zone))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with null or NaN in any cleaned column. Empty strings and zero salaries are kept."""
    return df.dropna(subset=schemas.CLEANED.names)


def failed_checks() -> Column:
    """Return an array of the column names that fail validation for a `derive_cleaned` row, in column order."""
    check_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in _FAILURE_CONDITIONS.items()
    )
    return F.expr(f"array_compact(array({check_exprs}))")


def project_cleaned(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the `keep` columns, followed by the 13 cleaned columns in schema order."""
    return df.select(*keep, *schemas.CLEANED.names)


def _candidates(raw: DataFrame, one_sided: str = "drop") -> DataFrame:
    """Filter out records with a null required field, so they are dropped in the scan, before any shuffle."""
    optional = (
        {"currency"}
        if one_sided == "drop"
        else {"currency", "salary_from", "salary_to"}
    )
    required = [
        "salary",
        *(path for name, path in FLAT_FIELDS.items() if name not in optional),
    ]
    return require_fields(raw).where(
        " AND ".join(f"{path} IS NOT NULL" for path in required)
    )


def get_valid_records(
    raw: DataFrame,
    rates: DataFrame,
    keep: Sequence[str] = (),
    zone: str = "UTC",
    one_sided: str = "drop",
) -> DataFrame:
    """Return the same rows as `clean_vacancies`, with all `derive_cleaned` columns and the fields in `keep`."""
    deduplicated = dedup_raw(_candidates(raw, one_sided), per=keep)
    return drop_incomplete(derive_cleaned(deduplicated, rates, keep, zone, one_sided))


def clean_vacancies(
    raw: DataFrame,
    rates: DataFrame,
    per: Sequence[str] = (),
    zone: str = "UTC",
    one_sided: str = "drop",
) -> DataFrame:
    """Build the cleaned table, with one row per distinct, complete record.

    Versions of a vacancy that differ in any field are all kept. The `per` columns are retained and added to the
    deduplication key. `zone` is the time zone of the calendar columns; for `one_sided`, see `salary_midpoint`.
    """
    return project_cleaned(get_valid_records(raw, rates, per, zone, one_sided), per)


def clean_records(
    records: DataFrame,
    rates: DataFrame,
    per: Sequence[str] = (),
    integers_as_text: bool = False,
) -> DataFrame:
    """Apply `clean_vacancies` to the JSON strings in `record`, comparing records as in `parse_records`.

    Canonicalization costs ten times as much as parsing, so records missing a required field are dropped first.
    """
    parsed = records.select(
        *per,
        "record",
        F.inline(F.array(parse_record("record", schemas.REQUIRED_FIELDS))),
    )
    return clean_vacancies(
        parse_records(_candidates(parsed).select(*per, "record"), integers_as_text),
        rates,
        per,
    )


def clean_with_fingerprints(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Return cleaned rows with their `dump_date` and record `fingerprint`, without deduplicating.

    Jobs that deduplicate across batches store the 16-byte fingerprints instead of the full records.
    """
    fingerprinted = with_fingerprint(_candidates(raw))
    keep = ["dump_date", "fingerprint"]
    return project_cleaned(
        drop_incomplete(derive_cleaned(fingerprinted, rates, keep)), keep
    )


def filter_valid_salaries(df: DataFrame) -> DataFrame:
    """Keep rows whose `average_salary` is positive and finite."""
    return df.where(is_positive_finite(F.col("average_salary")))
