"""Parquet tables that are written incrementally in numbered batches.

Each batch is one directory and is committed only once its success marker exists. Interrupted writes are therefore
invisible to readers, and rewriting a batch is idempotent. Each table supports one writer at a time.

A table with `lookup_by` columns is bucketed on them, so a lookup of any size shuffles only the lookup keys and never
the stored rows. Every `compact_after` batches are compacted into a snapshot; directories older than the last two
snapshots are no longer read and may be archived.
"""

import re
import uuid
from dataclasses import KW_ONLY, dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyflow.operators.skew import Lookup
from vacancyflow.sources.tables import empty_table
from vacancyflow.storage import glob, touch

REMOVED = "removed"

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _BatchFolder(NamedTuple):
    number: int
    path: str
    buckets: int


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)


@dataclass(frozen=True)
class _BatchStore:
    """Batch storage for one table. `schema` is a DDL string; `sort_by` sorts files so range filters skip most rows."""

    spark: SparkSession
    path: str
    schema: str
    _: KW_ONLY
    lookup_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    compact_after: int | None = 16

    def _committed(self, prefix: str) -> list[_BatchFolder]:
        markers = glob(self.spark, f"{self.path}/{prefix}-*/_SUCCESS*")
        matches = (
            re.fullmatch(r"(.*-(\d+))/_SUCCESS-?(\d*)", marker) for marker in markers
        )
        return sorted(
            _BatchFolder(int(match[2]), match[1], int(match[3] or 0))
            for match in matches
        )

    def _is_due(self, folders: list[_BatchFolder]) -> bool:
        return self.compact_after is not None and len(folders) >= self.compact_after

    def _commit(self, df: DataFrame, output_path: str) -> None:
        if not self.lookup_by:
            df.write.option(_MARK_SUCCESS, True).mode("overwrite").parquet(output_path)
            return
        # Spark stores bucketing metadata in the catalog, so register an external table for the duration of the write.
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        table = f"batch_{uuid.uuid4().hex}"
        writer = df.repartition(num_buckets, *self.lookup_by).write.bucketBy(
            num_buckets, *self.lookup_by
        )
        writer = writer.sortBy(*self.sort_by or self.lookup_by).option(
            _MARK_SUCCESS, False
        )
        writer.saveAsTable(table, "parquet", "overwrite", path=output_path)
        self.spark.sql(f"DROP TABLE {table}")
        touch(self.spark, f"{output_path}/_SUCCESS-{num_buckets}")

    def _load(
        self, folder: _BatchFolder, schema: str, key_lookup: Lookup | None
    ) -> DataFrame:
        if key_lookup is None or key_lookup.is_small or not folder.buckets:
            df = self.spark.read.schema(schema).parquet(folder.path)
        else:
            table = f"batch_{uuid.uuid4().hex}"
            location = folder.path.replace("'", r"\'")
            bucket_clause = f"CLUSTERED BY ({', '.join(self.lookup_by)}) INTO {folder.buckets} BUCKETS"
            self.spark.sql(
                f"CREATE TABLE {table} ({schema}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            df = self.spark.table(table)
            self.spark.sql(f"DROP TABLE {table}")
        return df if key_lookup is None else key_lookup.matching(df)


@dataclass(frozen=True)
class AppendTable(_BatchStore):
    """An append-only table. Snapshot N contains all batches numbered below N."""

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return [folder.number for folder in self._committed("batch")]

    def next_batch(self) -> int:
        """Return the batch number that follows the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def _folders(self, before: int | None) -> list[_BatchFolder]:
        snapshot = [
            folder
            for folder in self._committed("snapshot")
            if before is None or folder.number <= before
        ][-1:]
        start_batch_id = snapshot[0].number if snapshot else 0
        recent_batches = [
            folder
            for folder in self._committed("batch")
            if folder.number >= start_batch_id
        ]
        return snapshot + [
            folder
            for folder in recent_batches
            if before is None or folder.number < before
        ]

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read all rows, or only those written before batch `before`.

        If given, `matching` contains the `lookup_by` columns and filters the result to those keys.
        """
        folders = self._folders(before)
        if not folders:
            return empty_table(self.spark, self.schema)
        if matching is None:
            return self.spark.read.schema(self.schema).parquet(
                *(folder.path for folder in folders)
            )
        key_lookup = Lookup.of(matching.distinct())
        return _union(
            [self._load(folder, self.schema, key_lookup) for folder in folders]
        )

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write `df` as a batch, overwriting any previous attempt, and return the stored rows."""
        previous_folders = self._folders(batch_id)
        if len(previous_folders) > 1 and self._is_due(previous_folders):
            self._commit(self.read(before=batch_id), f"{self.path}/snapshot-{batch_id}")
        self._commit(df, f"{self.path}/batch-{batch_id}")
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/batch-{batch_id}"
        )


@dataclass(frozen=True)
class KeyedTable(_BatchStore):
    """A merge-on-read table with one row per key. Each batch stores only the changed rows."""

    keys: tuple[str, ...]

    def next_batch(self) -> int:
        """Return the batch number that follows the last committed batch."""
        return max((folder.number for folder in self._folders()), default=-1) + 1

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table's state before batch `before`.

        If given, `matching` contains the `lookup_by` columns and filters to those keys before batches are merged.
        """
        folders = self._folders(before)
        if not folders:
            return empty_table(self.spark, self.schema)
        versions_df = self._versions(
            folders, None if matching is None else Lookup.of(matching.distinct())
        )
        latest_df = self._latest(versions_df) if len(folders) > 1 else versions_df
        return latest_df.where(f"NOT {REMOVED}").drop(REMOVED, "_batch")

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert one row per key; a row with `removed` set to true is a tombstone that deletes its key."""
        folders = self._folders()
        if folders and batch_id <= folders[-1].number:
            return
        if REMOVED not in changes_df.columns:
            changes_df = changes_df.withColumn(REMOVED, F.lit(False))
        if self._is_due(folders):
            versions_df = self._versions(folders).unionByName(
                changes_df.withColumn("_batch", F.lit(batch_id))
            )
            self._commit(
                self._latest(versions_df).where(f"NOT {REMOVED}"),
                f"{self.path}/snapshot-{batch_id}",
            )
        else:
            self._commit(changes_df, f"{self.path}/changes-{batch_id}")

    def _folders(self, before: int | None = None) -> list[_BatchFolder]:
        """Return the latest snapshot and subsequent change batches, in ascending batch order."""
        snapshots, changes = (
            [
                folder
                for folder in self._committed(prefix)
                if before is None or folder.number < before
            ]
            for prefix in ("snapshot", "changes")
        )
        return snapshots[-1:] + [
            folder
            for folder in changes
            if not snapshots or folder.number > snapshots[-1].number
        ]

    def _versions(
        self, folders: list[_BatchFolder], key_lookup: Lookup | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, {REMOVED} boolean"
        return _union(
            [
                self._load(f, schema, key_lookup).withColumn("_batch", F.lit(f.number))
                for f in folders
            ]
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        columns = [name for name in versions_df.columns if name != "_batch"]
        values = F.struct(*(name for name in columns if name not in self.keys))
        latest_df = versions_df.groupBy(*self.keys).agg(
            F.max_by(values, "_batch").alias("_latest")
        )
        return latest_df.select(*self.keys, "_latest.*").select(columns)
