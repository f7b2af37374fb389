"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyflow.operators.cleaning import clean_vacancies
from vacancyflow.operators.paging import SearchLog
from vacancyflow.operators.rates import get_rates_for_date
from vacancyflow.sources.files import read_raw
from vacancyflow.sources.tables import read_table, table_path


def read_raw_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records for queries that use only known fields."""
    return read_table(spark, data_dir, "raw_vacancies")


def read_full_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records with every field in the source files, for queries that compare records."""
    return read_raw(spark, table_path(data_dir, "raw_vacancies"), "parquet")


def rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exchange rates used to convert salaries during cleaning."""
    return get_rates_for_date(read_table(spark, data_dir, "rate_documents"))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the full vacancy history as a single batch."""
    return clean_vacancies(read_full_records(spark, data_dir), rates(spark, data_dir))


def load_search_log(spark: SparkSession, data_dir: str) -> SearchLog:
    """Load the crawler log with page validation and pagination rules applied."""
    return SearchLog(read_table(spark, data_dir, "search_pages"))


def dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files from the collector folders."""
    return read_table(spark, data_dir, "dump_files")


def split_backfill_and_latest(records: DataFrame) -> list[DataFrame]:
    """Split records into a historical backfill batch and an incremental batch for the latest dump date."""
    latest_date = F.lit(records.agg(F.max("dump_date")).first()[0]).cast("date")
    return [
        records.where(F.col("dump_date") < latest_date),
        records.where(F.col("dump_date") == latest_date),
    ]
