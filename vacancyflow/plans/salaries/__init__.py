"""Queries for salary levels, distributions and trends."""

from pyspark.sql import DataFrame, SparkSession

from vacancyflow.operators.rates import read_rates
from vacancyflow.plans import inputs
from vacancyflow.reports import salaries
from vacancyflow.sources.tables import read_table


def salary_at_publication_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each cleaned salary at the exchange rate for its publication date."""
    historical_rates = read_rates(read_table(spark, data_dir, "rate_documents"))
    raw = inputs.read_full_records(spark, data_dir)
    return salaries.convert_at_publication_rate(
        raw, inputs.rates(spark, data_dir), historical_rates
    )


def salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary percentiles per region and experience level."""
    return salaries.percentiles(inputs.cleaned(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect salary outliers, such as hourly, yearly or unconverted amounts."""
    return salaries.detect_outliers(inputs.cleaned(spark, data_dir))


def salary_market_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each salary among all salaries for the same title."""
    return salaries.market_position(inputs.cleaned(spark, data_dir))


def salary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and salary by region, experience and employment, with all subtotals."""
    return salaries.cube(inputs.cleaned(spark, data_dir))


def salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each title's salaries by experience level."""
    return salaries.by_experience(inputs.cleaned(spark, data_dir))


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a salary histogram per experience level using 25,000-rouble bins."""
    return salaries.histogram(inputs.cleaned(spark, data_dir))


def monthly_salary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly salary growth, controlling for the mix of titles, regions and experience levels."""
    return salaries.monthly_index(inputs.cleaned(spark, data_dir))


def competing_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each offer, report competing offers with an overlapping, higher or lower salary range."""
    return salaries.competing_offers(inputs.read_raw_vacancies(spark, data_dir))
