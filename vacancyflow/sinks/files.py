"""File writers for dumps, cleaned rows and plain tables. Existing data is kept until the new write completes."""

import logging
from collections.abc import Callable, Collection
from datetime import date
from functools import partial
from typing import Literal

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from vacancyflow import schemas
from vacancyflow.functions.hashing import content_hash
from vacancyflow.functions.times import on_days
from vacancyflow.session import defaults
from vacancyflow.sources.files import (
    CSV_DIALECT,
    date_partition_path,
    latest_landed_versions,
    read_cleaned,
    read_dumps,
    read_landed,
    list_partition_dates,
)
from vacancyflow.storage import (
    has_glob_matches,
    exists,
    escape_glob,
    materialize,
    rename,
)
from vacancyflow.versions import VersionedFolder, find_interrupted_swaps

log = logging.getLogger(__name__)

Change = Literal["added", "replaced", "removed"]

_FORMAT_OPTIONS = {
    # Multiline CSV files are not splittable, so cap the file size to limit the size of each read task.
    "csv": {**CSV_DIALECT, "quoteAll": True, "maxRecordsPerFile": 1_000_000},
    "json": {"ignoreNullFields": False},
    # Gzip files are not splittable either.
    "text.gz": {"compression": "gzip", "maxRecordsPerFile": 250_000},
}
# Opening a file takes longer than writing a small date partition, so even a few kilobytes justify a separate task.
_SMALL_TASKS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}


def _writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    return df.write.format(file_format.removesuffix(".gz")).options(
        **_FORMAT_OPTIONS.get(file_format, {})
    )


def _has_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Check whether two DataFrames have the same columns and rows, using 64-bit row hashes and ignoring row order."""
    if left_df.dtypes != right_df.dtypes:
        return False
    digest = content_hash(left_df.schema.fields).cast("decimal(38, 0)")
    diff_df = left_df.select(F.lit(1).alias("rows"), digest.alias("digest")).union(
        right_df.select(F.lit(-1), -digest)
    )
    return not any(diff_df.agg(F.sum("rows"), F.sum("digest")).first())


def _replace_if_changed(
    df: DataFrame, path: str, file_format: str, read_fn: Callable[[str], DataFrame]
) -> None:
    """Overwrite a table only if its rows have changed, so reruns do not create redundant backups."""

    def is_unchanged(new_path: str, old_path: str) -> bool:
        data_globs = [
            f"{escape_glob(folder)}/[^_.]*" for folder in (new_path, old_path)
        ]
        if not has_glob_matches(df.sparkSession, f"{data_globs[1]}.{file_format}"):
            return False
        try:
            return _has_same_rows(*map(read_fn, data_globs))
        except (PySparkException, Py4JJavaError):
            log.warning(
                "%s cannot be compared with its successor, and is replaced", old_path
            )
            return False

    VersionedFolder(df.sparkSession, path).replace(
        _writer(df, file_format).save, is_unchanged
    )


def _write_folders(
    df: DataFrame, root: str, file_format: str, *partition_columns: str
) -> None:
    """Write with dynamic partition overwrite. Spark stages and renames the new partitions, leaving others intact."""
    with defaults(df.sparkSession, _SMALL_TASKS):
        writer = (
            _writer(df, file_format)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(*partition_columns).save(root)


def _partition_by_day(df: DataFrame, column: str) -> DataFrame:
    """Rebalance by date so that a small partition is written as one file and a large one is split across tasks."""
    return df.hint("rebalance", column)


def write_dumps(
    df: DataFrame, root: str, column: str, compressed: bool = False
) -> None:
    """Write the `record` column as JSON Lines, overwriting only the date partitions present in `df`.

    There is no shuffle, so the input should already be partitioned by date. Set `compressed` to write gzip files.
    """
    _write_folders(
        df.select(column, "record"), root, "text.gz" if compressed else "text", column
    )


def _daily_checksums(dumps: DataFrame, column: str) -> set[tuple]:
    """Return a (date, row count, order-independent checksum) tuple for each date."""
    checksum = F.sum(F.xxhash64("record").cast("decimal(38, 0)"))
    return {
        tuple(row)
        for row in dumps.groupBy(column).agg(F.count("*"), checksum).collect()
    }


def write_merged(
    df: DataFrame, root: str, column: str, compressed: bool = False
) -> dict[date, Change]:
    """Replace the full history under `root` with `df`, in the `write_dumps` layout, and return the changes by date.

    Only changed partitions are written and backed up. All of them are staged first and then swapped in one at a time,
    so an interruption leaves each partition entirely old or entirely new, and the next run completes the rest.
    """
    spark, df = df.sparkSession, df.select(column, "record")
    history = VersionedFolder(spark, root)
    for folder in (history, *find_interrupted_swaps(spark, root)):
        folder.recover()
    if not exists(spark, root):
        history.replace(
            lambda path: write_dumps(
                _partition_by_day(df, column), path, column, compressed
            )
        )
        return dict.fromkeys(sorted(list_partition_dates(spark, root, column)), "added")

    new_checksums = _daily_checksums(df, column)
    existing = list_partition_dates(spark, root, column)
    changed = sorted(
        day
        for day, *_ in new_checksums
        - _daily_checksums(read_dumps(spark, root, column), column)
    )
    if changed:
        with history.staging() as staging_path:
            write_dumps(
                _partition_by_day(df.where(on_days(column, changed)), column),
                staging_path,
                column,
                compressed,
            )
            for day in changed:
                move_staged = partial(
                    rename, spark, date_partition_path(staging_path, column, day)
                )
                VersionedFolder(spark, date_partition_path(root, column, day)).replace(
                    move_staged
                )
    removed = sorted(existing - {day for day, *_ in new_checksums})
    for day in removed:
        VersionedFolder(spark, date_partition_path(root, column, day)).retire()
    return {
        day: "replaced" if day in existing else "added" for day in changed
    } | dict.fromkeys(removed, "removed")


def land_raw(dumps: DataFrame, root: str, column: str) -> None:
    """Write each new or changed date partition as a new immutable version, without a shuffle."""
    spark = dumps.sparkSession
    versions = latest_landed_versions(spark, root, column)
    incoming = (
        _daily_checksums(dumps.where(on_days(column, versions)), column)
        if versions
        else set()
    )
    if incoming:
        unchanged = incoming & _daily_checksums(
            read_landed(spark, root, column, [day for day, *_ in incoming]), column
        )
        dumps = dumps.where(~on_days(column, [day for day, *_ in unchanged]))
    version_map = F.create_map(
        *(F.lit(value) for day, *_ in incoming for value in (day, versions[day]))
    )
    next_version = (
        F.coalesce(version_map.cast("map<date, int>")[F.col(column)], F.lit(0)) + 1
    )
    _write_folders(
        dumps.select(column, next_version.alias("version"), "record"),
        root,
        "text",
        column,
        "version",
    )


def write_cleaned(cleaned_df: DataFrame, path: str, file_format: str = "csv") -> None:
    """Overwrite `path` with the 13 cleaned columns, in schema order."""
    read_fn = partial(read_cleaned, cleaned_df.sparkSession, file_format=file_format)
    _replace_if_changed(
        cleaned_df.select(schemas.CLEANED.names), path, file_format, read_fn
    )


def write_cleaned_days(
    cleaned_df: DataFrame, root: str, column: str, days: Collection[date]
) -> None:
    """Overwrite the CSV partition of each date in `cleaned_df`, and truncate those in `days` that now have no rows."""
    existing_days = list_partition_dates(cleaned_df.sparkSession, root, column) & set(
        days
    )
    cleaned_df = cleaned_df.select(column, *schemas.CLEANED.names)
    if existing_days:
        cleaned_df = materialize(cleaned_df)
        for day in existing_days - {
            row[0] for row in cleaned_df.select(column).distinct().collect()
        }:
            write_cleaned(cleaned_df.limit(0), date_partition_path(root, column, day))
    _write_folders(_partition_by_day(cleaned_df, column), root, "csv", column)


def append_by_day(df: DataFrame, root: str, column: str, batch_id: int) -> None:
    """Append a batch to a date-partitioned Parquet table. A retried batch overwrites its own partitions."""
    _write_folders(
        _partition_by_day(df, column).withColumn("batch", F.lit(batch_id)),
        root,
        "parquet",
        column,
        "batch",
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return the stored rows."""
    _replace_if_changed(df, path, "parquet", df.sparkSession.read.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(problems_df: DataFrame, path: str, subject: str) -> None:
    """Overwrite a JSON Lines error report, and log a warning with its path if it is not empty."""
    _replace_if_changed(problems_df, path, "json", problems_df.sparkSession.read.text)
    sample_row = problems_df.sparkSession.read.text(path).first()
    if sample_row:
        log.warning(
            "%s are listed in %s, for example %s", subject, path, sample_row.value
        )
