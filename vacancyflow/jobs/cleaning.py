"""Cleaning jobs for raw record tables and collector dump files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vacancyflow.functions.times import on_days
from vacancyflow.jobs.ingestion import parse_valid_dumps
from vacancyflow.operators.cleaning import clean_records, clean_vacancies
from vacancyflow.operators.dump_files import filter_dated_dumps
from vacancyflow.reports.quality import distinct_records, rejected_records
from vacancyflow.session import defaults
from vacancyflow.sinks.files import (
    write_cleaned,
    write_cleaned_days,
    write_report,
    write_table,
)
from vacancyflow.sources.files import (
    date_partition_path,
    read_dumps,
    list_partition_dates,
)
from vacancyflow.sources.json_arrays import JsonArrays
from vacancyflow.sources.json_files import JsonFiles

# Spark's default 4 MB file open cost limits a task to 32 small dumps, so task startup dominates the run time.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": str(128 * 1024)}


def cleaned_folder(root: str, run_date: date) -> str:
    """Return the partition path of a run's cleaned output, which the mart job reads."""
    return date_partition_path(root, "run_date", run_date)


def clean_batch(
    raw: DataFrame,
    rates: DataFrame,
    root: str,
    run_date: date,
    file_format: str = "csv",
) -> str:
    """Clean `raw` as one batch, overwrite the run's partition under `root`, and return its path."""
    output_path = cleaned_folder(root, run_date)
    write_cleaned(clean_vacancies(raw, rates), output_path, file_format)
    return output_path


def clean_json_files(
    spark: SparkSession,
    path: str,
    rates: DataFrame,
    root: str,
    run_date: date,
    file_format: str = "csv",
    file_pattern: str = "*.json",
    reader: type[JsonFiles | JsonArrays] = JsonFiles,
) -> str:
    """Clean the files under `path` matching `file_pattern` as one batch, like `clean_batch`, regardless of schema.

    Records are deduplicated across files by comparing all field values. Readable data in corrupt files is kept;
    see `reader`. The paths of corrupt and blank files are reported per run in `_problems` under `root`.
    """
    output_path = cleaned_folder(root, run_date)
    with defaults(spark, _SMALL_FILES_CONF):
        files = reader(spark, path, file_pattern)
        write_report(
            files.problems(), f"{root}/_problems/{run_date}", "damaged and blank files"
        )
        write_cleaned(
            clean_records(files.records(), rates, integers_as_text=True),
            output_path,
            file_format,
        )
    return output_path


def clean_dump_files(
    files: DataFrame,
    rates: DataFrame,
    root: str,
    report_path: str,
    first: date | None = None,
    last: date | None = None,
    resume: bool = False,
) -> None:
    """Clean all collectors' dumps dated `first` through `last` into one CSV partition per date.

    Records are deduplicated within each date on their full JSON content. A partition becomes visible only when
    complete, so `resume` lets an interrupted backfill skip the dates it has already finished.
    """
    dumps = filter_dated_dumps(files).where(
        f"dump_date BETWEEN DATE'{first or date.min}' AND DATE'{last or date.max}'"
    )
    existing_dates = list_partition_dates(files.sparkSession, root, "dump_date")
    if resume:
        dumps = dumps.where(~on_days("dump_date", existing_dates))
    dump_dates = (
        [row.dump_date for row in dumps.select("dump_date").distinct().collect()]
        if existing_dates
        else []
    )
    cleaned = clean_records(
        parse_valid_dumps(dumps, report_path), rates, per=["dump_date"]
    )
    write_cleaned_days(cleaned, root, "dump_date", dump_dates)


def clean_history(
    spark: SparkSession, history_root: str, rates: DataFrame
) -> DataFrame:
    """Clean a merged JSON history as one batch, deduplicating records across all dates."""
    return clean_records(read_dumps(spark, history_root, "dump_date"), rates)


def compact_history(raw: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with the deduplicated records, and return it."""
    return write_table(distinct_records(raw), path)


def quarantine_rejected_records(
    raw: DataFrame, rates: DataFrame, path: str
) -> DataFrame:
    """Overwrite the table at `path` with the records rejected during cleaning, and return it."""
    return write_table(rejected_records(raw, rates), path)
