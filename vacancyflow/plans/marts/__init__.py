"""Queries that build and publish the data marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vacancyflow.jobs import publishing
from vacancyflow.jobs.cleaning import clean_batch
from vacancyflow.jobs.incremental import IncrementalSalaryMart
from vacancyflow.jobs.warehouse import Warehouse
from vacancyflow.operators import marts
from vacancyflow.plans import inputs
from vacancyflow.reports import salaries
from vacancyflow.sinks.marts import FolderTarget
from vacancyflow.storage import fresh_folder, materialize

# The initial warehouse load includes only dumps before this date.
_INITIAL_LOAD_DATE = date(2023, 11, 15)


def _publish_and_read_mart(
    spark: SparkSession, data_dir: str, mart: marts.Mart
) -> DataFrame:
    target = FolderTarget(fresh_folder(spark, "marts"))
    publishing.publish(inputs.cleaned(spark, data_dir), target, [mart])
    return publishing.read_mart(spark, target, mart)


def average_salary_by_city_profession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned history to CSV, then publish and return its mean salary per title and region."""
    root = fresh_folder(spark, "salary_mart")
    today = date.today()
    target = FolderTarget(f"{root}/marts")
    clean_batch(
        inputs.read_full_records(spark, data_dir),
        inputs.rates(spark, data_dir),
        f"{root}/cleaned",
        today,
    )
    publishing.publish_run(spark, f"{root}/cleaned", today, target, [marts.SALARY])
    return publishing.read_mart(spark, target, marts.SALARY)


def demand_by_city_profession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the count of cleaned vacancies per title and region."""
    return _publish_and_read_mart(spark, data_dir, marts.DEMAND)


def hiring_activity_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the count of cleaned vacancies per publication weekday."""
    return _publish_and_read_mart(spark, data_dir, marts.WEEKDAY)


def mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the salary mart, ordered by title and region."""
    return marts.preview(
        marts.average_salary_by_city_profession(inputs.cleaned(spark, data_dir))
    )


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three marts twice to simulate consecutive daily runs and return reconciliation totals."""
    cleaned = materialize(inputs.cleaned(spark, data_dir))
    target = FolderTarget(fresh_folder(spark, "marts"))
    publishing.publish(cleaned, target)
    publishing.publish(cleaned, target)
    return publishing.reconcile(spark, target)


def incremental_salary_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the salary and demand mart incrementally and return its change history."""
    mart = IncrementalSalaryMart(spark, fresh_folder(spark, "incremental_mart"))
    rates = inputs.rates(spark, data_dir)
    for batch in inputs.split_backfill_and_latest(
        inputs.read_full_records(spark, data_dir)
    ):
        mart.apply(batch, rates)
    return mart.history()


def load_vacancy_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse in two runs and return its dimension members with their facts."""
    warehouse = Warehouse(spark, fresh_folder(spark, "warehouse"))
    rates = inputs.rates(spark, data_dir)
    records = inputs.read_full_records(spark, data_dir)
    warehouse.load(records.where(f"dump_date < DATE'{_INITIAL_LOAD_DATE}'"), rates)
    warehouse.load(records, rates)
    return warehouse.members()


def normalized_title_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the salary and demand mart by normalized title, merging spelling variants."""
    return salaries.by_normalized_title(inputs.cleaned(spark, data_dir))


def take_home_salary_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the salary mart net of income tax so that gross and net offers are comparable."""
    return salaries.net_salary_mart(
        inputs.read_full_records(spark, data_dir), inputs.rates(spark, data_dir)
    )
