"""Merge the logs of multiple crawlers that assign search IDs independently."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyflow import schemas
from vacancyflow.operators.paging import PAGE_KEY, SEARCH_ORIGIN, union_searches
from vacancyflow.operators.skew import Lookup, join_lookup
from vacancyflow.sinks.batches import AppendTable
from vacancyflow.storage import materialize

log = logging.getLogger(__name__)


class MergedLog:
    """Merged crawl log in two tables under `root`: pages with global search IDs, and the local-to-global ID mapping.

    A run writes its new searches first and its new pages last, which commits the run. An interrupted run is
    therefore invisible to readers, and committed IDs never change.
    """

    def __init__(self, spark: SparkSession, root: str):
        searches_schema = "log string, local_id bigint, search_id bigint, added_by int"
        self._searches = AppendTable(spark, f"{root}/searches", searches_schema)
        self._pages = AppendTable(
            spark, f"{root}/pages", schemas.SEARCH_PAGES.toDDL(), compact_after=None
        )

    def runs(self) -> int:
        """Return the number of committed runs."""
        return max(self._pages.batches(), default=0)

    def pages(self) -> DataFrame:
        """Return the merged log, with the same schema as a single crawler's log."""
        return self._pages.read()

    def searches(self) -> DataFrame:
        """Return each search's source key (`log`, `local_id`), global ID (`search_id`) and first run (`added_by`)."""
        return self._searches.read(before=self.runs() + 1)

    def _ids_for(self, source_keys: DataFrame, run_id: int) -> DataFrame:
        """Return global IDs for distinct `source_keys`, storing new searches with IDs above the current maximum."""
        existing = self.searches()
        next_id = existing.selectExpr("coalesce(max(search_id), 0) + 1").first()[0]
        # Materialize so that a retried task reads rows in the same order and assigns the same IDs.
        new_searches = materialize(
            source_keys.join(existing, SEARCH_ORIGIN, "left_anti")
        )
        id_expr = f"monotonically_increasing_id() + {next_id} AS search_id"
        inserted = self._searches.write(
            new_searches.selectExpr(*SEARCH_ORIGIN, id_expr, f"{run_id} AS added_by"),
            run_id,
        )
        return (
            existing.unionByName(inserted)
            .drop("added_by")
            .join(source_keys, SEARCH_ORIGIN, "left_semi")
        )

    def merge(self, logs: Mapping[str, DataFrame]) -> int:
        """Append new pages from the named logs, including failed pages, and return the number added.

        A log can be passed in full or incrementally, but its name must stay the same. Pages are compared by key,
        so only new page bodies are shuffled as long as the keys can be broadcast.
        """
        run_id = self.runs() + 1
        all_pages = union_searches(logs)
        incoming_keys = materialize(all_pages.select(*SEARCH_ORIGIN, "page").distinct())
        mapped_keys = join_lookup(
            incoming_keys,
            self._ids_for(incoming_keys.select(SEARCH_ORIGIN).distinct(), run_id),
            SEARCH_ORIGIN,
        )
        new_keys = Lookup.of(
            mapped_keys.join(self.pages().select(PAGE_KEY), PAGE_KEY, "left_anti")
        )
        join_keys = [*SEARCH_ORIGIN, "page"]
        new_pages = new_keys.attach_to(
            all_pages.drop("search_id"), join_keys
        ).dropDuplicates(join_keys)
        self._pages.write(new_pages.select(schemas.SEARCH_PAGES.names), run_id)
        log.info(
            "run %d merged %d new pages from %d logs",
            run_id,
            new_keys.row_count,
            len(logs),
        )
        return new_keys.row_count

    def summary(self) -> DataFrame:
        """Return `searches` with each search's page count (`logged_pages`) and total body size (`body_bytes`)."""
        page_stats = (
            self.pages()
            .groupBy("search_id")
            .agg(
                F.count("*").alias("logged_pages"),
                F.sum(F.zeroifnull(F.octet_length("body"))).alias("body_bytes"),
            )
        )
        return (
            self.searches()
            .join(page_stats, "search_id")
            .select(*self.searches().columns, "logged_pages", "body_bytes")
        )
