"""Queries for the cleaning job, its individual rules and data quality reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vacancyflow.jobs import cleaning as jobs
from vacancyflow.jobs.ingestion import merge_dumps
from vacancyflow.operators import cleaning
from vacancyflow.plans import inputs
from vacancyflow.reports import quality
from vacancyflow.sources.files import read_cleaned
from vacancyflow.storage import fresh_folder


def clean_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the full history, write the 13-column CSV table and read it back."""
    raw = inputs.read_full_records(spark, data_dir)
    rates = inputs.rates(spark, data_dir)
    return read_cleaned(
        spark,
        jobs.clean_batch(raw, rates, fresh_folder(spark, "cleaned"), date.today()),
    )


def clean_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the collectors' JSON dumps, write one CSV directory per date and read the output back."""
    output_dir = fresh_folder(spark, "backfill")
    files = inputs.dump_files(spark, data_dir)
    rates = inputs.rates(spark, data_dir)
    jobs.clean_dump_files(
        files, rates, f"{output_dir}/cleaned", f"{output_dir}/corrupt_dumps"
    )
    return read_cleaned(spark, f"{output_dir}/cleaned", filed_by="dump_date")


def dedup_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated raw records and return their occurrence counts and first and last seen dates."""
    records = jobs.compact_history(
        inputs.read_full_records(spark, data_dir), fresh_folder(spark, "records")
    )
    return records.select(
        "id", "name", "snippet.requirement", "copies", "first_seen", "last_seen"
    )


def normalize_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each salary range to one rouble amount, in strict (both bounds) and lenient (either bound) variants."""
    normalized = cleaning.normalize_salary(
        inputs.read_raw_vacancies(spark, data_dir),
        inputs.rates(spark, data_dir),
        ["dump_date"],
    )
    return normalized.select(
        "dump_date",
        "id",
        "salary_from",
        "salary_to",
        "currency",
        "rate",
        "average_salary",
        "lenient_salary",
    )


def experience_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each experience label to years, or to null if the cleaning job rejects the label."""
    return quality.experience_labels(inputs.read_raw_vacancies(spark, data_dir))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse publication timestamps and extract their date parts in UTC, Moscow and Berlin time."""
    return quality.publication_times(
        inputs.read_raw_vacancies(spark, data_dir),
        ["UTC", "Europe/Moscow", "Europe/Berlin"],
    )


def rejected_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records rejected during cleaning and return them with their rejection reasons."""
    raw = inputs.read_full_records(spark, data_dir)
    rates = inputs.rates(spark, data_dir)
    rejected = jobs.quarantine_rejected_records(
        raw, rates, fresh_folder(spark, "quarantine")
    )
    return rejected.select("id", "name", "published_at", "reason", "failed_checks")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per dump after deduplication and cleaning, and those dropped for having only one salary bound."""
    return quality.cleaning_funnel(
        inputs.read_full_records(spark, data_dir), inputs.rates(spark, data_dir)
    )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and lengths of each dump's text fields to detect source degradation."""
    return quality.profile_fields(inputs.read_raw_vacancies(spark, data_dir))


def unconverted_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List currencies whose salaries are treated as roubles because no exchange rate is available."""
    return quality.unconverted_currencies(
        inputs.read_full_records(spark, data_dir), inputs.rates(spark, data_dir)
    )


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vacancies with conflicting duplicates within a dump, which the cleaning job counts more than once."""
    return quality.find_conflicting_duplicates(
        inputs.read_full_records(spark, data_dir)
    )


def one_sided_salary_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each title's mean salary would change if salaries with only one bound were included."""
    return quality.one_sided_bias(
        inputs.read_full_records(spark, data_dir), inputs.rates(spark, data_dir)
    )


def clean_merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the collectors' dumps into one JSON history and clean it as a single batch."""
    output_dir = fresh_folder(spark, "merge")
    merge_dumps(
        inputs.dump_files(spark, data_dir),
        f"{output_dir}/history",
        f"{output_dir}/corrupt_dumps",
    )
    return jobs.clean_history(
        spark, f"{output_dir}/history", inputs.rates(spark, data_dir)
    )
