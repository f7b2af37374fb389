"""Vacancy lifecycle queries: additions, updates and removals."""

from pyspark.sql import DataFrame, SparkSession

from vacancyflow.jobs.incremental import CurrentVacancies
from vacancyflow.plans import inputs
from vacancyflow.reports import lifecycle
from vacancyflow.sinks.files import write_table
from vacancyflow.storage import fresh_folder


def upsert_current_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dumps into a table of each vacancy's latest state and return that table."""
    current_vacancies = CurrentVacancies(spark, fresh_folder(spark, "current"))
    for batch in inputs.split_backfill_and_latest(
        inputs.read_raw_vacancies(spark, data_dir)
    ):
        current_vacancies.merge(batch)
    return current_vacancies.read()


def vacancy_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each vacancy's title and salary."""
    return write_table(
        lifecycle.version_history(inputs.read_raw_vacancies(spark, data_dir)),
        fresh_folder(spark, "versions"),
    )


def daily_vacancy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vacancies added, removed, retained and relisted in each dump."""
    return lifecycle.daily_changes(inputs.read_raw_vacancies(spark, data_dir))


def salary_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every salary increase or decrease for listed vacancies."""
    return lifecycle.salary_revisions(
        inputs.read_raw_vacancies(spark, data_dir), inputs.rates(spark, data_dir)
    )


def vacancy_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period of consecutive dumps in which a vacancy was listed."""
    return lifecycle.listing_periods(inputs.read_raw_vacancies(spark, data_dir))


def open_vacancies_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open vacancies per region and calendar day, including days without a crawl."""
    return lifecycle.open_by_day(inputs.read_raw_vacancies(spark, data_dir))


def vacancy_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate listing survival curves by experience label, treating open vacancies as right-censored."""
    return lifecycle.survival_curve(inputs.read_raw_vacancies(spark, data_dir))


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vacancies that an employer reposted under new IDs, which inflates demand counts."""
    return lifecycle.repost_chains(inputs.read_raw_vacancies(spark, data_dir))


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days between a vacancy's publication and its first dump."""
    return lifecycle.publication_lag(inputs.read_raw_vacancies(spark, data_dir))
