"""File readers for raw records, collector directories, exchange rate documents and cleaned rows."""

import re
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vacancyflow import schemas
from vacancyflow.functions.times import on_days
from vacancyflow.sources.json_arrays import scan_at_braces, split_arrays
from vacancyflow.sources.listing import (
    listed_paths,
    uri_to_path,
    scan_tree,
    tree_depth,
    build_recursive_glob,
)
from vacancyflow.sources.tables import ANY_FILE_AGE, empty_table
from vacancyflow.storage import has_glob_matches, glob
from vacancyflow.versions import find_interrupted_swaps, resolve_read_path

# Shared by the writer and reader so that whitespace, quotes, backslashes and line breaks round-trip.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Depth up to which a running stream detects new directories with a leading underscore.
WATCHED_DEPTH = 4

# Maximum dump size that `read_dump_parts` reads in a single task. The task needs several times that size in memory.
MAX_WHOLE_DUMP_BYTES = 64 * 1024 * 1024

_WHOLE_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_raw(
    spark: SparkSession,
    path: str,
    file_format: str = "json",
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read raw records with all their fields from a JSON array, JSON Lines or a columnar format.

    Deduplication compares every field, so `schema` must be complete. Providing it skips JSON schema inference.
    Malformed JSON fails the read; `jobs.cleaning.clean_json_files` reports it and continues instead.
    """
    reader = (
        spark.read.format(file_format)
        .options(mergeSchema=True, mode="FAILFAST")
        .options(**options)
    )
    if schema is None and file_format == "json":
        inferred_schema = reader.load(path).schema
        # JSON may omit null fields, but input with none of the known fields is not vacancy data.
        if inferred_schema.names and set(inferred_schema.names).isdisjoint(
            schemas.REQUIRED_FIELDS.names
        ):
            raise schemas.SchemaError(
                f"{path} holds no vacancy records, only {', '.join(inferred_schema.names)}"
            )
        schema = schemas.merge_schemas(inferred_schema, schemas.REQUIRED_FIELDS)
    return (reader if schema is None else reader.schema(schema)).load(path)


def _as_dump_files(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        "path", "modificationTime AS modified_at", "CAST(content AS string) AS content"
    )


def dump_glob(start_date: date | None = None, end_date: date | None = None) -> str:
    """Return a glob for dump file names, limited to the inclusive date range if both dates are given."""
    if start_date is None or end_date is None:
        return "????-??-??_vacancies.json"
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return "{" + ",".join(map(str, days)) + "}_vacancies.json"


def _with_blank_files(scan_df: DataFrame, files_df: DataFrame) -> DataFrame:
    blank_df = (
        listed_paths(scan_df)
        .join(scan_df.select("path"), "path", "left_anti")
        .withColumn("content", F.lit(""))
    )
    return _as_dump_files(files_df).unionByName(blank_df, allowMissingColumns=True)


def read_collector_files(
    spark: SparkSession, root: str, name_glob: str = "*"
) -> DataFrame:
    """Recursively read the files under `root` into the schema of the `dump_files` table.

    Only files matching `name_glob` are opened, each by a single task and with a 2 GB limit. A filter on
    `modified_at` prunes files before they are opened. Zero-byte files have a null `modified_at`.
    """
    scan_df = scan_tree(spark, spark.read.format("binaryFile"), root, name_glob)
    return _with_blank_files(scan_df, scan_df)


def read_dump_parts(
    spark: SparkSession,
    root: str,
    name_glob: str = dump_glob(),
    whole_dump_bytes: int = MAX_WHOLE_DUMP_BYTES,
) -> DataFrame:
    """Read dumps of any size as (`path`, `content`), like `read_collector_files` but splitting large files.

    A dump larger than `whole_dump_bytes` is read in parallel and returned as multiple rows, each a JSON array with
    a subset of its records. As with a small dump, malformed JSON anywhere invalidates the whole file, which is then
    returned as one row with empty content. The threshold therefore does not affect jobs that combine records across
    files, but jobs that depend on file boundaries or record order cannot use this reader.
    """
    scan_df = scan_tree(spark, spark.read.format("binaryFile"), root, name_glob)
    small_df = _with_blank_files(
        scan_df, scan_df.where(F.col("length") <= whole_dump_bytes)
    ).select("path", "content")
    large_df = scan_df.where(F.col("length") > whole_dump_bytes).select("path")
    if large_df.isEmpty():
        return small_df
    is_large = F.col("_metadata.file_size") > whole_dump_bytes
    chunks_df, file_status = split_arrays(
        scan_at_braces(spark, root, name_glob).where(is_large)
    )
    path = uri_to_path("uri").alias("path")
    is_valid = F.col("is_array") & ~F.col("is_marked")
    json_array = F.concat(F.lit("["), F.array_join("records", ","), F.lit("]"))
    valid_df = (
        file_status.attach_to(chunks_df, ["uri"])
        .where(is_valid)
        .select(path, json_array)
    )
    invalid_df = large_df.join(
        file_status.table.where(is_valid).select(path), "path", "left_anti"
    )
    return small_df.union(valid_df).union(invalid_df.withColumn("content", F.lit("")))


def stream_collector_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream the dumps under `root` as they arrive. Collectors must move fully written files into place.

    Spark re-evaluates the glob on every trigger, so it picks up directories created while the stream is running.
    A zero-byte file triggers a batch but produces no row; `streaming.records.FolderIngestion` handles those files.
    """
    if not has_glob_matches(spark, root):
        raise FileNotFoundError(f"there is no folder {root}")
    reader = spark.readStream.format("binaryFile").schema(_WHOLE_FILE_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True, pathGlobFilter=dump_glob(), **ANY_FILE_AGE
    )
    return _as_dump_files(
        reader.load(
            build_recursive_glob(root, max(WATCHED_DEPTH, tree_depth(spark, root)))
        )
    )


def read_rate_file(spark: SparkSession, path: str, rate_date: date) -> DataFrame:
    """Read a downloaded exchange rate document into the schema of the `rate_documents` table."""
    document_df = spark.read.format("binaryFile").load(path)
    return document_df.select(
        F.lit(rate_date).alias("rate_date"), F.col("content").alias("body")
    )


def date_partition_path(root: str, column: str, day: date) -> str:
    """Return the partition path for `day` in a date-partitioned table."""
    return f"{root}/{column}={day.isoformat()}"


def list_partition_dates(spark: SparkSession, root: str, column: str) -> set[date]:
    """Return the dates that have a partition under `root`."""
    return {
        date.fromisoformat(path.rpartition("=")[2])
        for path in glob(spark, f"{root}/{column}=*")
    }


def read_dumps(
    spark: SparkSession, root: str, column: str, days: Collection[date] | None = None
) -> DataFrame:
    """Read stored dumps as (`column`, `record`), with each full record as a JSON string; `days` filters partitions.

    A partition whose replacement is incomplete is read from its previous version.
    """
    schema = f"record string, {column} date"
    reader = spark.read.schema(schema).option("lineSep", "\n")
    stored_df = (
        reader.text(root)
        if list_partition_dates(spark, root, column)
        else empty_table(spark, schema)
    )
    dumps_df = stored_df.select(column, "record")
    for folder in find_interrupted_swaps(spark, root):
        day = F.lit(date.fromisoformat(folder.name.removeprefix(f"{column}=")))
        dumps_df = dumps_df.union(
            spark.read.text(folder.readable(), lineSep="\n").select(day, "value")
        )
    return dumps_df if days is None else dumps_df.where(on_days(column, days))


def latest_landed_versions(
    spark: SparkSession, root: str, column: str
) -> dict[date, int]:
    """Return the latest landed version number for each date under `root`."""
    matches = (
        re.search(r"=([\d-]+)/version=(\d+)$", path)
        for path in glob(spark, f"{root}/{column}=*/version=*")
    )
    return dict(
        sorted((date.fromisoformat(match[1]), int(match[2])) for match in matches)
    )


def read_landed(
    spark: SparkSession, root: str, column: str, days: Collection[date]
) -> DataFrame:
    """Read the latest landed version of each date in `days`, with the same schema as `read_dumps`."""
    versions = latest_landed_versions(spark, root, column)
    schema = f"record string, {column} date, version int"
    paths = [
        f"{date_partition_path(root, column, day)}/version={versions[day]}"
        for day in versions.keys() & set(days)
    ]
    reader = spark.read.schema(schema).option("basePath", root)
    return (
        reader.text(paths, lineSep="\n") if paths else empty_table(spark, schema)
    ).select(column, "record")


def read_appended(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read a Parquet table that a stream appends to. The result is empty until the first batch is written."""
    if not glob(spark, root):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(root).select(schema.names)


def read_cleaned(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    filed_by: str | None = None,
) -> DataFrame:
    """Read cleaned rows with the declared schema; `filed_by` is the partition column of a date-partitioned table.

    Spark parses only the columns selected downstream. A mismatched CSV header or a malformed line fails the
    read.
    """
    schema = (
        schemas.CLEANED
        if filed_by is None
        else schemas.prepend_date_column(schemas.CLEANED, filed_by)
    )
    reader = spark.read.format(file_format).schema(schema)
    path = resolve_read_path(spark, path)
    if file_format != "csv":
        return reader.load(path).select(schema.names)
    df = reader.options(
        **CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).load(path)
    # Cleaned rows contain no nulls, so any null string read from CSV was originally an empty string.
    return df.fillna("").select(schema.names)
