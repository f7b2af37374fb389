"""Shared checkpointing and query lifecycle management for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vacancyflow.schemas import SchemaError
from vacancyflow.session import defaults
from vacancyflow.sinks.batches import KeyedTable
from vacancyflow.sources.tables import empty_table
from vacancyflow.storage import glob
from vacancyflow.versions import replace_folder

# State is unbounded without a watermark, so keep it on disk in RocksDB with changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_ADAPTIVE = "spark.sql.adaptive.enabled"


def foreach_batch_writer(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its id to `process_batch`, which must be idempotent.

    Spark disables adaptive query execution (AQE) for stateful streams. It is re-enabled while a batch is processed.
    """

    def process_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # The batch's session is private to this stream, so other queries are unaffected.
        conf = batch_df.sparkSession.conf
        previous_value = conf.get(_ADAPTIVE)
        conf.set(_ADAPTIVE, "true")
        try:
            process_batch(batch_df, batch_id)
        finally:
            conf.set(_ADAPTIVE, previous_value)

    return stream.writeStream.outputMode(output_mode).foreachBatch(process_with_aqe)


def upsert_writer(table: KeyedTable, aggregates: DataFrame) -> DataStreamWriter:
    """Build a writer that upserts each batch's changed aggregates into `table`."""

    def upsert(changes: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_batch():
            # The batch is already committed, but it must still be computed for the state store to advance.
            changes.write.format("noop").mode("append").save()
        else:
            table.upsert(changes, batch_id)

    return foreach_batch_writer(aggregates, upsert, "update")


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints together under `root`.

    Restarting with the same root resumes from the checkpoint, without data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by output name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's stored result."""

    def hold_layout(self, stream: DataFrame) -> None:
        """Save the stream's schema alongside the checkpoints, and raise `SchemaError` if it later changes.

        State derived from entire records cannot be compared with records that have a different schema.
        """
        schema_dir = f"{self.root}/layout"
        if not glob(self.spark, schema_dir):
            replace_folder(
                self.spark,
                schema_dir,
                empty_table(self.spark, stream.schema).write.parquet,
            )
        stored_schema = self.spark.read.parquet(schema_dir).schema.simpleString()
        input_schema = stream.schema.simpleString()
        if stored_schema != input_schema:
            raise SchemaError(
                f"{self.root} was built from {stored_schema}, but the input is now {input_schema}; start a new folder"
            )

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start queries that process the available data and stop, or trigger at interval `every` ("5 minutes")."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        with defaults(self.spark, _STATE_DEFAULTS):
            return [
                writer.option("checkpointLocation", f"{self.root}/progress/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self.writers(stream).items()
            ]

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Start the queries, await termination and return the stored result. If one fails, all are stopped."""
        queries = self.start(stream, every)
        try:
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()
        return self.read()
