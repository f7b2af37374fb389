"""Queries for vacancy demand by region, time and title."""

from pyspark.sql import DataFrame, SparkSession

from vacancyflow.plans import inputs
from vacancyflow.reports import demand
from vacancyflow.sources.tables import read_table


def top_titles_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by demand in each region, including vacancies without a salary."""
    return demand.top_titles(inputs.read_raw_vacancies(spark, data_dir))


def hiring_activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report publication activity for every weekday and hour in Moscow time."""
    return demand.activity_by_hour(inputs.read_raw_vacancies(spark, data_dir))


def weekly_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each title's weekly demand with the previous week and a four-week moving average."""
    return demand.weekly_trend(inputs.cleaned(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a region's publication count far exceeds its baseline for that weekday."""
    return demand.detect_demand_spikes(inputs.read_raw_vacancies(spark, data_dir))


def area_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up vacancies through the area hierarchy, from neighbourhoods to countries."""
    return demand.area_rollup(
        inputs.read_raw_vacancies(spark, data_dir),
        read_table(spark, data_dir, "area_directory"),
    )


def regional_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted sample of 20 vacancies per region for manual review of the marts."""
    return demand.sample_for_review(inputs.cleaned(spark, data_dir))
