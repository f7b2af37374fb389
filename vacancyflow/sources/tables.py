"""Batch and streaming readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vacancyflow import schemas
from vacancyflow.storage import glob, is_file

TABLES = {
    "raw_vacancies": schemas.RAW_VACANCIES,
    "search_pages": schemas.SEARCH_PAGES,
    "dump_files": schemas.DUMP_FILES,
    "rate_documents": schemas.RATE_DOCUMENTS,
    "area_directory": schemas.AREA_DIRECTORY,
}

# By default a stream skips a file that is a week older than the newest one it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return spark.createDataFrame([], schema).limit(0)


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in `data_dir`, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under `path`. Set `files_per_batch` to process a backlog incrementally."""
    reader = spark.readStream.schema(schema).options(**ANY_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def infer_parquet_schema(
    spark: SparkSession, path: str, declared_schema: StructType
) -> StructType:
    """Merge `declared_schema` with the schema of the Parquet files currently under `path`."""
    if not is_file(spark, path) and not glob(spark, f"{path}/[^_.]*"):
        return declared_schema
    return schemas.merge_schemas(
        spark.read.option("mergeSchema", True).parquet(path).schema, declared_schema
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table from `data_dir`, including every column present in its files at startup."""
    path = table_path(data_dir, table_name)
    schema = infer_parquet_schema(spark, path, TABLES[table_name])
    if is_file(spark, path):
        # A streaming source requires a directory or glob, so wrap the file name in braces to make it a glob.
        path = f"{data_dir.rstrip('/')}/{{{table_name}.parquet}}"
    return stream_parquet(spark, path, schema, files_per_batch)
