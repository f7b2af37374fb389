"""Ingestion queries that load search responses and collector files into stored dumps."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyflow.jobs import daily, ingestion
from vacancyflow.jobs.archive import DumpArchive
from vacancyflow.operators.cleaning import extract_main_fields
from vacancyflow.operators.skew import ensure_min_partitions
from vacancyflow.plans import inputs
from vacancyflow.reports import collectors, searches
from vacancyflow.sinks.marts import FolderTarget
from vacancyflow.sources.files import date_partition_path, read_dumps
from vacancyflow.sources.tables import read_table
from vacancyflow.storage import fresh_folder
from vacancyflow.versions import VersionedFolder

# The initial run processes only files that arrived before this time.
_INITIAL_RUN_TIME = datetime(2023, 11, 15, tzinfo=UTC)


def accepted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged pages accepted under the crawler's stopping rules, with their item counts."""
    pages = inputs.load_search_log(spark, data_dir).accepted_pages()
    return pages.select("search_id", "page", "run_date", "tag", "pages", "item_count")


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item from the accepted pages, with its search tag and rank."""
    return searches.search_hits(inputs.load_search_log(spark, data_dir))


def search_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each search's stop reason and how much of the reported result set it collected."""
    return searches.search_completeness(inputs.load_search_log(spark, data_dir))


def extract_daily_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON dump per crawl day from the search responses and return the written records."""
    root = fresh_folder(spark, "extract")
    ingestion.extract_dumps(
        read_table(spark, data_dir, "search_pages"),
        f"{root}/dumps",
        f"{root}/failed_searches",
    )
    return extract_main_fields(
        read_dumps(spark, f"{root}/dumps", "run_date"), "run_date"
    )


def land_raw_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load dumps into the write-once landing table in two runs and return each file's size and checksum."""
    landing_dir = fresh_folder(spark, "landing")
    files = inputs.dump_files(spark, data_dir)
    ingestion.land_dumps(
        files.where(F.col("modified_at") < _INITIAL_RUN_TIME), landing_dir
    )
    ingestion.land_dumps(files, landing_dir)
    landed_files = ingestion.landing_table(spark, landing_dir).read()
    return landed_files.selectExpr(
        "path",
        "dump_date",
        "landed_by",
        "bigint(octet_length(content)) AS byte_count",
        "sha2(content, 256) AS content_sha256",
    )


def merge_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all valid dump files into one JSON history and return its records."""
    root = fresh_folder(spark, "merge")
    ingestion.merge_dumps(
        inputs.dump_files(spark, data_dir), f"{root}/history", f"{root}/corrupt_dumps"
    )
    return extract_main_fields(
        read_dumps(spark, f"{root}/history", "dump_date"), "dump_date"
    )


def refresh_merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the dumps in two runs and report which date partitions the second run rewrote and backed up."""
    root = fresh_folder(spark, "refresh")
    files = inputs.dump_files(spark, data_dir)
    history_path = f"{root}/history"
    report_path = f"{root}/corrupt_dumps"
    ingestion.merge_dumps(
        files.where(F.col("modified_at") < _INITIAL_RUN_TIME), history_path, report_path
    )
    changes = [
        (
            day,
            change,
            len(
                VersionedFolder(
                    spark, date_partition_path(history_path, "dump_date", day)
                ).versions()
            ),
        )
        for day, change in ingestion.merge_dumps(
            files, history_path, report_path
        ).items()
    ]
    counts = (
        read_dumps(spark, history_path, "dump_date")
        .groupBy("dump_date")
        .agg(F.count("*").alias("record_count"))
    )
    changes_df = spark.createDataFrame(
        changes, "dump_date date, change string, old_copies int"
    )
    return counts.join(changes_df, "dump_date", "left").fillna(
        {"change": "kept", "old_copies": 0}
    )


def archive_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the dumps in two runs with record-level deduplication, then restore them all."""
    archive = DumpArchive(spark, fresh_folder(spark, "archive"))
    files = inputs.dump_files(spark, data_dir)
    archive.add(files.where(F.col("modified_at") < _INITIAL_RUN_TIME))
    archive.add(files)
    return archive.restore()


def export_raw_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw table as one JSON dump per day and return the exported records."""
    root = fresh_folder(spark, "export")
    ingestion.export_dumps(inputs.read_full_records(spark, data_dir), root)
    return extract_main_fields(read_dumps(spark, root, "dump_date"), "dump_date")


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline for every crawl day and return each day's published mart."""
    root = fresh_folder(spark, "daily")
    pages = read_table(spark, data_dir, "search_pages")
    folders = daily.DailyFolders.under(root)
    target = FolderTarget(f"{root}/marts")
    return daily.run_daily_pipeline(
        pages, inputs.rates(spark, data_dir), folders, target
    )


def read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exchange rates in roubles per currency unit for every day with a parseable rate document."""
    return ingestion.load_rates(
        read_table(spark, data_dir, "rate_documents"),
        fresh_folder(spark, "rate_problems"),
    )


def dump_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation result, record count and arrival delay of every collector file."""
    return collectors.audit_files(
        ensure_min_partitions(inputs.dump_files(spark, data_dir))
    )


def dump_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types in the dumps, with their first and last seen dates."""
    return collectors.schema_drift(
        ensure_min_partitions(inputs.dump_files(spark, data_dir))
    )


def missing_dump_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges for which a collector delivered no valid dump."""
    return collectors.find_missing_days(
        ensure_min_partitions(inputs.dump_files(spark, data_dir))
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether any search completed for each crawl day and search term."""
    return searches.crawl_coverage(inputs.load_search_log(spark, data_dir))
