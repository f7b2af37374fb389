"""Streaming queries that run until all available source files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from vacancyflow.plans import inputs
from vacancyflow.sources.tables import stream_table
from vacancyflow.storage import fresh_folder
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


def ingest_new_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each new dump exactly once and return ingestion counts per file."""
    job = DumpIngestion(spark, fresh_folder(spark, "ingestion"))
    job.run(stream_table(spark, data_dir, "dump_files"))
    return job.landed_files()


def stream_clean_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming records, deduplicating within each dump, and return the cleaned table."""
    job = ContinuousCleaning(
        spark, fresh_folder(spark, "cleaning"), inputs.rates(spark, data_dir)
    )
    return job.run(stream_table(spark, data_dir, "raw_vacancies"))


def stream_salary_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the salary and demand mart from the stream and return it."""
    job = SalaryMartStream(
        spark, fresh_folder(spark, "salary_mart"), inputs.rates(spark, data_dir)
    )
    return job.run(stream_table(spark, data_dir, "raw_vacancies"))


def stream_hourly_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publications per region and hour, excluding records older than the search period."""
    job = HourlyPublications(spark, fresh_folder(spark, "hourly"))
    return job.run(stream_table(spark, data_dir, "raw_vacancies"))


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vacancies per region over a 30-day publication window that slides by one day."""
    job = SlidingDemand(spark, fresh_folder(spark, "sliding"))
    return job.run(stream_table(spark, data_dir, "raw_vacancies"))


def stream_employer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each employer's publications into activity sessions."""
    job = EmployerSessions(spark, fresh_folder(spark, "sessions"))
    return job.run(stream_table(spark, data_dir, "raw_vacancies"))


def stream_closed_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vacancies absent from the dumps for seven days and report when they reappeared."""
    job = ClosedVacancies(spark, fresh_folder(spark, "closures"))
    return job.run(stream_table(spark, data_dir, "raw_vacancies"))


def stream_search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit records in page order and report the progress of each search."""
    job = SearchProgress(spark, fresh_folder(spark, "search_progress"))
    return job.run(stream_table(spark, data_dir, "search_pages"))


def stream_search_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed crawler requests in ten-minute windows."""
    job = SearchFailures(spark, fresh_folder(spark, "search_failures"))
    return job.run(stream_table(spark, data_dir, "search_pages"))
