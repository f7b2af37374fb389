"""Deduplicated archive of collector dumps."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyflow.functions.canonical_json import canonical_json
from vacancyflow.functions.evaluation import with_pushdown_barrier
from vacancyflow.functions.json_text import canonical_fingerprint
from vacancyflow.jobs.ingestion import parse_valid_dumps, find_new_dumps
from vacancyflow.operators.skew import Lookup
from vacancyflow.sinks.batches import AppendTable
from vacancyflow.storage import Passes

log = logging.getLogger(__name__)


class DumpArchive:
    """Content-addressed dump archive, stored as three tables under `root`.

    The tables hold canonical records keyed by SHA-256, each dump's sequence of fingerprints, and file metadata.

    A run appends one directory to each table and never rewrites another run's records or sequences. The files
    table is written last and commits the run, so an interrupted run is invisible to readers and safe to retry.
    Each path is archived only once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._report = f"{root}/corrupt_dumps"
        records_schema = "fingerprint binary, record string, stored_by int"
        sequences_schema = (
            "path string, position int, dump_date date, fingerprint binary"
        )
        self._records = AppendTable(
            spark, f"{root}/records", records_schema, compact_after=None
        )
        self._sequences = AppendTable(
            spark, f"{root}/sequences", sequences_schema, compact_after=None
        )
        files_schema = (
            "path string, modified_at timestamp, dump_date date, record_count bigint"
        )
        self.files = AppendTable(spark, f"{root}/files", files_schema)

    def _next_run(self) -> int:
        return max(self.files.next_batch(), 1)

    def add(self, files: DataFrame) -> int:
        """Archive the valid dumps in `files` whose paths are new, and return the number of new records.

        Corrupt dumps are reported by path under the root and retried on every run, so repaired files are picked
        up. Only the fingerprint column is read from previously archived records.
        """
        run_id = self._next_run()
        new_dumps = find_new_dumps(files, self.files)
        records = parse_valid_dumps(new_dumps, self._report).withColumn(
            "record", with_pushdown_barrier(canonical_json("record"))
        )
        with Passes("archive") as scratch:
            hashed_records = scratch.store(
                records.withColumn(
                    "fingerprint", canonical_fingerprint(F.col("record"))
                )
            )
            incoming_keys = Lookup.of(hashed_records.select("fingerprint").distinct())
            existing_keys = Lookup.of(
                incoming_keys.matching(
                    self._records.read(before=run_id).select("fingerprint")
                )
            )
            new_records = existing_keys.excluding(
                hashed_records.select("fingerprint", "record").dropDuplicates(
                    ["fingerprint"]
                )
            )
            inserted_count = self._records.write(
                new_records.withColumn("stored_by", F.lit(run_id)), run_id
            ).count()
            sequences = self._sequences.write(hashed_records.drop("record"), run_id)
        record_counts = sequences.groupBy("path").agg(
            F.count("*").alias("record_count")
        )
        self.files.write(
            new_dumps.select("path", "modified_at", "dump_date").join(
                record_counts, "path"
            ),
            run_id,
        )
        log.info("run %d archived %d new records", run_id, inserted_count)
        return inserted_count

    def restore(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Return the records in the inclusive date range as (`path`, `position`, `dump_date`, `record`, `stored_by`)."""
        run_id = self._next_run()
        sequences = self._sequences.read(before=run_id)
        records = self._records.read(before=run_id)
        if first is None and last is None:
            record_lookup = Lookup.stored(records)
        else:
            sequences = sequences.where(
                F.col("dump_date").between(
                    str(first or date.min), str(last or date.max)
                )
            )
            record_lookup = Lookup.of(
                Lookup.of(sequences.select("fingerprint").distinct()).matching(records)
            )
        return record_lookup.attach_to(sequences, ["fingerprint"]).drop("fingerprint")

    def restore_files(
        self, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """Rebuild the dumps in the date range as (`path`, `modified_at`, `content`), the input schema of dump jobs."""
        ordered_records = F.sort_array(F.collect_list(F.struct("position", "record")))[
            "record"
        ]
        content = F.concat(
            F.lit("["), F.array_join(ordered_records, ","), F.lit("]")
        ).alias("content")
        dumps = self.restore(first, last).groupBy("path").agg(content)
        return self.files.read().select("path", "modified_at").join(dumps, "path")

    def faults(self) -> DataFrame:
        """Return (`path`, `record_count`, `intact`) for dumps that cannot be restored due to missing or corrupt data."""
        run_id = self._next_run()
        valid_records = self._records.read(before=run_id).where(
            canonical_fingerprint(F.col("record")) == F.col("fingerprint")
        )
        matched = Lookup.of(valid_records.select("fingerprint")).attach_to(
            self._sequences.read(before=run_id), ["fingerprint"]
        )
        intact_counts = matched.groupBy("path").agg(F.count("*").alias("intact"))
        file_counts = (
            self.files.read()
            .select("path", "record_count")
            .join(intact_counts, "path", "left")
            .fillna(0)
        )
        return file_counts.where("intact != record_count")
