"""Queries for employer concentration, salary practices and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from vacancyflow.plans import inputs
from vacancyflow.reports import employers


def employer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated hiring is among employers in each region."""
    return employers.concentration(inputs.read_raw_vacancies(spark, data_dir))


def salary_disclosure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report salary disclosure by employer to assess selection bias in the salary marts."""
    return employers.salary_disclosure(inputs.read_raw_vacancies(spark, data_dir))


def employer_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employer's salaries with those of other employers for the same jobs."""
    return employers.pay_premium(inputs.cleaned(spark, data_dir))


def employer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employer accounts that are transitively linked by shared names."""
    return employers.account_groups(inputs.read_raw_vacancies(spark, data_dir))
