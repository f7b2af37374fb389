"""Ingestion jobs that store search responses and collector files as dumps."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyflow.functions.json_text import render_record
from vacancyflow.functions.times import on_days
from vacancyflow.operators.cleaning import record_fields
from vacancyflow.operators.dump_files import (
    filter_dated_dumps,
    split_records_and_corrupt_dumps,
)
from vacancyflow.operators.paging import SearchLog
from vacancyflow.operators.rates import (
    first_rate_per_currency,
    parse_rate_entries,
    rate_problems,
)
from vacancyflow.operators.skew import Lookup, join_lookup, ensure_min_partitions
from vacancyflow.sinks.batches import AppendTable
from vacancyflow.sinks.files import Change, write_dumps, write_merged, write_report
from vacancyflow.storage import materialize

log = logging.getLogger(__name__)


def extract_dumps(
    pages: DataFrame,
    dumps_root: str,
    report_path: str,
    run_dates: Collection[date] | None = None,
) -> None:
    """Write the records of the accepted search pages as one dump per `run_date`, and report failed searches.

    Only dates that have records are overwritten, limited to `run_dates` if given. A search that crosses
    midnight is still processed in full.
    """
    date_filter = F.lit(True) if run_dates is None else on_days("run_date", run_dates)
    if run_dates is not None:
        pages = join_lookup(
            pages,
            pages.where(date_filter).select("search_id").distinct(),
            ["search_id"],
        )
    search_log = SearchLog(pages)
    write_dumps(search_log.records().where(date_filter), dumps_root, "run_date")
    write_report(search_log.failures(), report_path, "failed searches")


def landing_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the landing table, which holds each raw dump and the ID of the run that ingested it.

    Each source path is stored as one row, because millions of small files would overwhelm a shared file system.
    """
    schema = "path string, modified_at timestamp, content string, dump_date date, landed_by int"
    return AppendTable(spark, path, schema, compact_after=None)


def find_new_dumps(files: DataFrame, landing: AppendTable) -> DataFrame:
    """Return the dumps not yet in the landing table. Anti-joins on path alone, then looks up only the new dumps."""
    dumps = filter_dated_dumps(files)
    if not landing.batches():
        return dumps
    return Lookup.of(
        dumps.select("path").join(landing.read().select("path"), "path", "left_anti")
    ).matching(dumps)


def land_dumps(files: DataFrame, landing_path: str) -> int:
    """Append dumps with new paths to the landing table, unparsed, and return how many were added.

    Each run commits atomically, so an interrupted run adds nothing.
    """
    landing = landing_table(files.sparkSession, landing_path)
    run_id = max(landing.next_batch(), 1)
    landed_count = landing.write(
        find_new_dumps(files, landing).withColumn("landed_by", F.lit(run_id)), run_id
    ).count()
    log.info("run %d landed %d dumps", run_id, landed_count)
    return landed_count


def parse_valid_dumps(files: DataFrame, report_path: str) -> DataFrame:
    """Return the records of the valid dumps, and write a report of the corrupt ones."""
    records, corrupt_dumps = split_records_and_corrupt_dumps(
        ensure_min_partitions(filter_dated_dumps(files))
    )
    write_report(corrupt_dumps, report_path, "corrupt dumps")
    return records


def merge_dumps(
    files: DataFrame, history_root: str, report_path: str
) -> dict[date, Change]:
    """Overwrite the merged history with all records of the valid dumps, keeping duplicates and all fields.

    Returns the dates that changed; see `write_merged`.
    """
    changes = write_merged(
        parse_valid_dumps(files, report_path), history_root, "dump_date"
    )
    log.info("%d days of the merged history changed", len(changes))
    return changes


def export_dumps(
    raw_df: DataFrame, history_root: str, compressed: bool = True
) -> dict[date, Change]:
    """Export raw records, with all their fields, as a JSON history in the same format as `merge_dumps`.

    Plain text is about twenty times the size of the source table, so the files are gzipped unless `compressed`
    is False. Spark and `read_dumps` read either form transparently.
    """
    record = render_record(F.struct(*(f"`{name}`" for name in record_fields(raw_df))))
    records = ensure_min_partitions(raw_df).select("dump_date", record.alias("record"))
    return write_merged(records, history_root, "dump_date", compressed)


def load_rates(documents: DataFrame, report_path: str) -> DataFrame:
    """Return the exchange rates from all rate sheets, and report unreadable sheets and entries."""
    entries = materialize(parse_rate_entries(documents))
    write_report(
        rate_problems(entries), report_path, "unreadable rate sheets and entries"
    )
    return first_rate_per_currency(entries)
