"""Track crawler failures and search progress from the stream of logged responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vacancyflow.operators.paging import (
    HTTP_OK,
    PAGE_KEY,
    validate_pages,
    explode_page_items,
    resolve_search_outcomes,
)
from vacancyflow.operators.skew import Lookup, join_lookup
from vacancyflow.sinks.batches import AppendTable, KeyedTable
from vacancyflow.storage import materialize
from vacancyflow.streaming.runner import StreamJob, foreach_batch_writer, upsert_writer


class SearchFailures(StreamJob):
    """Counts requests, failures and timeouts in ten-minute windows. Duplicate log rows count once."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = """interval_start timestamp, request_count bigint, failure_count bigint, timeout_count bigint,
                    failure_share double"""
        self._counts = KeyedTable(spark, f"{root}/counts", schema, ("interval_start",))

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        requests = stream.select(*PAGE_KEY, "status", "fetched_at").dropDuplicates(
            PAGE_KEY
        )
        intervals = requests.groupBy(F.window("fetched_at", "10 minutes")).agg(
            F.expr("count(*) AS request_count"),
            F.expr(f"count_if(NOT status <=> {HTTP_OK}) AS failure_count"),
            F.expr("count_if(status IS NULL) AS timeout_count"),
        )
        failure_share = "failure_count / request_count AS failure_share"
        counts = intervals.selectExpr(
            "window.start AS interval_start", "*", failure_share
        )
        return {"counts": upsert_writer(self._counts, counts.drop("window"))}

    def read(self) -> DataFrame:
        """Return one row per window that has requests."""
        return self._counts.read()


class SearchProgress(StreamJob):
    """Emits each page's records exactly once, as soon as it and all earlier pages of its search are accepted.

    An out-of-order page is validated once and buffered until its predecessors arrive. Each batch resumes pagination
    for the affected searches using only the buffered validation results; a buffered body is read only when emitted.
    """

    _PAGE = "search_id bigint, page int, run_date date, tag string"
    _VERDICT = ("status", "sound", "pages", "item_count")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        record_schema = f"{self._PAGE}, position int, record string"
        search_key = ("search_id",)
        self._records = AppendTable(
            spark, f"{root}/records", record_schema, compact_after=None
        )
        validation_schema = "search_id bigint, page int, status int, sound boolean, pages int, item_count int"
        self._held = KeyedTable(
            spark,
            f"{root}/held",
            validation_schema,
            tuple(PAGE_KEY),
            lookup_by=search_key,
        )
        body_schema = f"{self._PAGE}, body string"
        self._bodies = KeyedTable(
            spark,
            f"{root}/bodies",
            body_schema,
            tuple(PAGE_KEY),
            lookup_by=tuple(PAGE_KEY),
        )
        progress_schema = "search_id bigint, released_pages bigint, released_items bigint, state string"
        self._progress = KeyedTable(
            spark, f"{root}/searches", progress_schema, search_key, lookup_by=search_key
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "searches": foreach_batch_writer(
                stream.select(*PAGE_KEY, "run_date", "tag", "status", "body"),
                self._apply,
            )
        }

    def _open_pages(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return validation results for the new and buffered pages of this batch's unfinished searches."""
        search_ids = batch_df.select("search_id")
        buffered = self._held.read(batch_id, search_ids).withColumn("held", F.lit(True))
        pages = batch_df.select(
            *PAGE_KEY, *self._VERDICT, F.lit(False).alias("held")
        ).unionByName(buffered)
        deduplicated = materialize(
            pages.groupBy(*PAGE_KEY, *self._VERDICT).agg(
                F.bool_or("held").alias("held")
            )
        )
        with_progress = join_lookup(
            deduplicated,
            self._progress.read(batch_id, search_ids),
            ["search_id"],
            "left",
        )
        return with_progress.where("state IS NULL OR state = 'waiting'").selectExpr(
            *deduplicated.columns,
            "coalesce(released_pages, 0) AS first_page",
            "coalesce(released_items, 0) AS items_before",
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(validate_pages(batch_df.dropDuplicates(PAGE_KEY)))
        pages = self._open_pages(batch_df, batch_id)
        with_outcomes = materialize(
            Lookup.of(resolve_search_outcomes(pages)).attach_to(pages, ["search_id"])
        )
        should_emit = "page >= first_page AND page < stop_page"
        should_buffer = "outcome = 'missing' AND page > stop_page"

        def select_new_bodies(condition: str) -> DataFrame:
            page_keys = Lookup.of(
                with_outcomes.where(f"NOT held AND {condition}").select(PAGE_KEY)
            )
            return page_keys.matching(
                batch_df.select(*PAGE_KEY, "run_date", "tag", "body")
            )

        buffered_bodies = self._bodies.read(
            batch_id, with_outcomes.where(f"held AND {should_emit}").select(PAGE_KEY)
        )
        self._records.write(
            explode_page_items(
                select_new_bodies(should_emit).unionByName(buffered_bodies)
            ),
            batch_id,
        )
        body_deletes = with_outcomes.where(
            f"held AND NOT ({should_buffer})"
        ).selectExpr(*PAGE_KEY, "true AS removed")
        body_inserts = select_new_bodies(should_buffer).withColumn(
            "removed", F.lit(False)
        )
        self._bodies.upsert(
            body_inserts.unionByName(body_deletes, allowMissingColumns=True), batch_id
        )
        buffer_changes = with_outcomes.where(f"held != ({should_buffer})").selectExpr(
            *PAGE_KEY, *self._VERDICT, "held AS removed"
        )
        self._held.upsert(buffer_changes, batch_id)
        searches = with_outcomes.groupBy("search_id", "stop_page", "outcome").agg(
            F.expr(
                f"max(items_before) + sum(IF({should_emit}, item_count, 0)) AS released_items"
            )
        )
        state_expr = "CASE outcome WHEN 'complete' THEN 'done' WHEN 'missing' THEN 'waiting' ELSE 'failed' END AS state"
        progress = searches.selectExpr(
            "search_id", "stop_page AS released_pages", "released_items", state_expr
        )
        self._progress.upsert(progress, batch_id)

    def read(self) -> DataFrame:
        """Return each search's emitted page and item counts and its state: done, failed or waiting."""
        return self._progress.read()

    def released_records(self) -> DataFrame:
        """Return the full emitted records with their source search, page and position."""
        return self._records.read()
