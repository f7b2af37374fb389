"""Validate collector files (`path`, `modified_at`, `content`) and extract records from the dumps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyflow.functions.evaluation import with_pushdown_barrier
from vacancyflow.functions.json_text import record_count, split_array
from vacancyflow.functions.paths import snapshot_date
from vacancyflow.operators.skew import Lookup


def filter_dated_dumps(files: DataFrame) -> DataFrame:
    """Keep files that match the dump naming pattern and add the `dump_date` parsed from the name."""
    return files.withColumn("dump_date", snapshot_date("path")).where(
        "dump_date IS NOT NULL"
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Add `dump_date`, `record_count` and a `verdict`: ignored, corrupt, empty or ok.

    A dump is corrupt unless its entire content is one JSON array of objects, either single-line or multiline.
    """
    count_expr = F.when(
        F.col("dump_date").isNotNull(), record_count("content").cast("bigint")
    )
    verdict_sql = """CASE WHEN dump_date IS NULL THEN 'ignored'
                      WHEN record_count IS NULL THEN 'corrupt'
                      WHEN record_count = 0 THEN 'empty'
                      ELSE 'ok' END"""
    dated_files = files.withColumn("dump_date", snapshot_date("path"))
    return dated_files.withColumn(
        "record_count", with_pushdown_barrier(count_expr)
    ).withColumn("verdict", F.expr(verdict_sql))


def _records(dumps: DataFrame) -> DataFrame:
    return dumps.select(
        "path",
        "dump_date",
        F.posexplode(split_array(F.col("content"))).alias("position", "record"),
    )


def extract_dump_records(files: DataFrame) -> DataFrame:
    """Explode valid dumps into (`path`, `dump_date`, `position`, `record`), with full records as single-line JSON."""
    return _records(validate_files(files).where("verdict = 'ok'"))


def split_records_and_corrupt_dumps(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `extract_dump_records` rows and the corrupt dumps (`path`, `dump_date`), validating each dump once."""
    corrupt_dumps = Lookup.of(
        validate_files(files).where("verdict = 'corrupt'").select("path", "dump_date")
    )
    return (
        _records(corrupt_dumps.excluding(filter_dated_dumps(files))),
        corrupt_dumps.table,
    )
