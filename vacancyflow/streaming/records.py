"""Streaming jobs for record ingestion, cleaning and salary aggregation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from vacancyflow import schemas
from vacancyflow.jobs.ingestion import parse_valid_dumps
from vacancyflow.operators.cleaning import clean_with_fingerprints
from vacancyflow.operators.dump_files import filter_dated_dumps
from vacancyflow.operators.marts import MART_KEYS, aggregate_salary_and_demand
from vacancyflow.operators.skew import Lookup
from vacancyflow.sinks.batches import AppendTable, KeyedTable
from vacancyflow.sinks.files import append_by_day, write_report
from vacancyflow.sources.files import (
    dump_glob,
    read_appended,
    read_collector_files,
    stream_collector_files,
)
from vacancyflow.storage import materialize
from vacancyflow.streaming.runner import StreamJob, foreach_batch_writer, upsert_writer


class DumpIngestion(StreamJob):
    """Ingests each dump file exactly once, partitioned by the date in its name, however late it arrives."""

    _SCHEMA = schemas.prepend_date_column(
        StructType().add("path", "string").add("record", "string"), "dump_date"
    )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"landed": foreach_batch_writer(filter_dated_dumps(stream), self._land)}

    def _land(self, dumps: DataFrame, batch_id: int) -> None:
        records = parse_valid_dumps(
            dumps, f"{self.root}/corrupt/batch={batch_id}"
        ).drop("position")
        append_by_day(records, f"{self.root}/landed", "dump_date", batch_id)

    def read(self) -> DataFrame:
        """Return (`dump_date`, `path`, `record`), where `record` is the full JSON text."""
        return read_appended(self.spark, f"{self.root}/landed", self._SCHEMA)

    def landed_files(self) -> DataFrame:
        """Count ingested records and distinct ids per source file."""
        ids = self.read().selectExpr(
            "path", "dump_date", "nullif(from_json(record, 'id string').id, '') AS id"
        )
        return ids.groupBy("path", "dump_date").agg(
            F.count("*").alias("record_count"),
            F.count_distinct("id").alias("vacancy_count"),
        )


class FolderIngestion(DumpIngestion):
    """Runs `DumpIngestion` on the collectors' directories, including files that Spark's file source skips.

    The source emits a path only once, and not at all if the file is empty at the time. Each batch therefore also
    lists the directories and compares them with a ledger of processed paths. Zero-byte files are reported in
    `blank` under the root and ingested by the first batch after they are populated.
    """

    def __init__(self, spark: SparkSession, root: str, source: str):
        super().__init__(spark, root)
        self._source = source
        self._ledger = AppendTable(spark, f"{root}/taken", "path string")

    def arrivals(self) -> DataFrame:
        """Return the input stream to pass to `start` or `run`."""
        return stream_collector_files(self.spark, self._source)

    def _taken(self, batch_id: int) -> DataFrame:
        """Return the paths processed by earlier batches, backfilling a missing ledger from ingested records."""
        if batch_id and not self._ledger.batches():
            ingested = read_appended(
                self.spark,
                f"{self.root}/landed",
                StructType.fromDDL("path string, batch int"),
            )
            self._ledger.write(
                ingested.where(F.col("batch") < batch_id).select("path").distinct(),
                batch_id - 1,
            )
        return self._ledger.read(before=batch_id)

    def _land(self, dumps: DataFrame, batch_id: int) -> None:
        listed_dumps = filter_dated_dumps(
            read_collector_files(self.spark, self._source, dump_glob())
        )
        unprocessed = materialize(
            listed_dumps.select("path", "modified_at").join(
                self._taken(batch_id), "path", "left_anti"
            )
        )
        write_report(
            unprocessed.where("modified_at IS NULL").select("path"),
            f"{self.root}/blank",
            "dumps of no bytes",
        )

        ready_files = unprocessed.where("modified_at IS NOT NULL")
        new_dumps = Lookup.stored(ready_files.select("path")).matching(dumps)
        missed_files = Lookup.of(
            ready_files.join(dumps.select("path"), "path", "left_anti")
        )
        if missed_files.row_count:
            # Prune by modification time so that files outside the range are never opened.
            mtime_range = missed_files.table.selectExpr(
                "unix_micros(min(modified_at))", "unix_micros(max(modified_at))"
            )
            candidates = listed_dumps.where(
                F.col("modified_at").between(
                    *(_timestamp_from_micros(bound) for bound in mtime_range.first())
                )
            )
            new_dumps = new_dumps.unionByName(missed_files.matching(candidates))
        super()._land(new_dumps, batch_id)
        self._ledger.write(ready_files.select("path"), batch_id)


def _timestamp_from_micros(microseconds: int) -> Column:
    return F.timestamp_micros(F.lit(microseconds))


class ContinuousCleaning(StreamJob):
    """Cleans records, deduplicates them per dump date and appends them to the cleaned table."""

    def __init__(self, spark: SparkSession, root: str, rates: DataFrame):
        super().__init__(spark, root)
        self._rates = rates

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        self.hold_layout(stream)
        deduplicated = clean_with_fingerprints(stream, self._rates).dropDuplicates(
            ["dump_date", "fingerprint"]
        )
        return {
            "cleaned": foreach_batch_writer(
                deduplicated.drop("fingerprint"), self._append
            )
        }

    def _append(self, cleaned: DataFrame, batch_id: int) -> None:
        append_by_day(cleaned, f"{self.root}/cleaned", "dump_date", batch_id)

    def read(self) -> DataFrame:
        """Return `dump_date` and the 13 cleaned columns."""
        return read_appended(
            self.spark,
            f"{self.root}/cleaned",
            schemas.prepend_date_column(schemas.CLEANED, "dump_date"),
        )


class SalaryMartStream(StreamJob):
    """Maintains salary and demand aggregates per title and region, counting each distinct record once."""

    def __init__(self, spark: SparkSession, root: str, rates: DataFrame):
        super().__init__(spark, root)
        self._rates = rates
        schema = "vacancy_name string, region_name string, demand_count bigint, average_salary double"
        self._mart = KeyedTable(spark, f"{root}/mart", schema, MART_KEYS)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        self.hold_layout(stream)
        cleaned = clean_with_fingerprints(stream, self._rates).select(
            "fingerprint", *MART_KEYS, "average_salary"
        )
        return {
            "mart": upsert_writer(
                self._mart,
                aggregate_salary_and_demand(cleaned.dropDuplicates(["fingerprint"])),
            )
        }

    def read(self) -> DataFrame:
        """Return one row per title and region."""
        return self._mart.read()
