"""Queries for search term results and skill mentions in vacancies."""

from pyspark.sql import DataFrame, SparkSession

from vacancyflow.plans import inputs
from vacancyflow.reports import searches, skills


def tag_demand_and_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit count, vacancy count and mean salary per search term."""
    return searches.tag_demand_and_salary(
        inputs.load_search_log(spark, data_dir), inputs.rates(spark, data_dir)
    )


def tag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the vacancies returned for different search terms."""
    return searches.tag_overlap(inputs.load_search_log(spark, data_dir))


def skill_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the search terms mentioned in each vacancy's title or requirements."""
    return skills.mentions(inputs.read_raw_vacancies(spark, data_dir))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of skills that employers frequently request together."""
    return skills.frequent_itemsets(inputs.read_raw_vacancies(spark, data_dir))
