"""Validate paginated search responses from the crawler log and extract their records.

Pagination starts at page 0. It stops before the first missing or invalid page, or after the
first page whose `pages` value is less than or equal to its page number.
"""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyflow import schemas
from vacancyflow.functions.evaluation import with_pushdown_barrier
from vacancyflow.functions.json_text import (
    ANY_OBJECT_TYPE,
    count_objects,
    parse_json_strict,
    split_array,
)
from vacancyflow.operators.skew import Lookup, ensure_min_partitions
from vacancyflow.storage import materialize

HTTP_OK = 200
# Log rows that share this key are duplicates of the same response.
PAGE_KEY = ["search_id", "page"]
# Composite key that identifies a search across crawlers: the log name and the search ID within that log.
SEARCH_ORIGIN = ["log", "local_id"]

_BYTES_PER_SLICE = 128 * 1024 * 1024


def union_searches(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union crawler logs, adding the source name as `log` and the original search ID as `local_id`.

    `search_id` becomes a struct of the two, so searches with colliding IDs stay separate. Columns are
    matched by name. `fetched_at` is optional, and columns outside the page log schema are dropped.
    """
    if not logs:
        raise ValueError("there must be at least one log")

    def normalize_log(name: str, df: DataFrame) -> DataFrame:
        if missing := sorted(
            {*schemas.SEARCH_PAGES.names} - {*df.columns, "fetched_at"}
        ):
            raise schemas.SchemaError(
                f"the log {name} lacks these columns: {', '.join(missing)}"
            )
        return df.to(schemas.SEARCH_PAGES).withColumns(
            {"log": F.lit(name), "local_id": F.col("search_id")}
        )

    combined = reduce(
        lambda acc, df: acc.union(df), map(normalize_log, logs, logs.values())
    )
    return combined.withColumn("search_id", F.struct(*SEARCH_ORIGIN))


def validate_pages(log: DataFrame) -> DataFrame:
    """Add the validity flag `sound` and the response metadata: `pages`, `item_count` and `found`.

    A page is valid if its status is 200 and its body is a single JSON object with an integer `pages`
    and an `items` array of objects.
    """
    body = parse_json_strict(
        "body", f"struct<items: array<{ANY_OBJECT_TYPE}>, pages: int, found: variant>"
    )
    parsed = log.withColumn(
        "response", with_pushdown_barrier(F.when(F.col("status") == HTTP_OK, body))
    )
    metadata_cols = {
        "pages": F.col("response.pages"),
        "item_count": count_objects(F.col("response.items")),
        "found": F.expr(
            "IF(schema_of_variant(response.found) = 'BIGINT', try_cast(response.found AS bigint), NULL)"
        ),
    }
    is_valid = F.expr("pages IS NOT NULL AND item_count IS NOT NULL")
    return (
        parsed.withColumns(metadata_cols).withColumn("sound", is_valid).drop("response")
    )


def resolve_search_outcomes(pages: DataFrame) -> DataFrame:
    """Find where pagination stops for each search: (`search_id`, `stop_page`, `outcome`, `stop_status`).

    `pages` holds validated pages with `first_page`, the search's starting page. Pages in the range
    [`first_page`, `stop_page`) are accepted. The outcome is complete, missing, bad_status or bad_body.

    Each page emits a marker for its own number and one for the next, so two aggregations find the first gap
    in the valid pages without sorting an entire search in a single task.
    """
    markers = pages.selectExpr(
        "search_id",
        "first_page",
        """stack(3,
               bigint(first_page), false, false, false, NULL,
               bigint(page), true, sound, false, status,
               page + 1L, false, false, sound AND page >= greatest(pages, first_page), NULL
           ) AS (number, logged, sound, past_end, status)""",
    )
    outcome_sql = f"""CASE WHEN bool_or(past_end) THEN 'complete'
                       WHEN bool_or(sound) THEN NULL
                       WHEN NOT bool_or(logged) THEN 'missing'
                       WHEN max(status) = {HTTP_OK} THEN 'bad_body'
                       ELSE 'bad_status' END AS outcome"""
    by_page = markers.where("number >= first_page").groupBy("search_id", "number")
    stop_candidates = by_page.agg(
        F.expr(outcome_sql), F.max("status").alias("stop_status")
    ).where("outcome IS NOT NULL")
    first_stop = F.expr(
        "min(struct(number AS stop_page, outcome, stop_status)) AS stop"
    )
    return (
        stop_candidates.groupBy("search_id")
        .agg(first_stop)
        .select("search_id", "stop.*")
    )


def explode_page_items(pages: DataFrame) -> DataFrame:
    """Explode the `body` of valid pages into one row per item, with its `position` and full `record` as JSON."""
    return pages.select(
        "*",
        F.posexplode(split_array(F.col("body"), "items")).alias("position", "record"),
    ).drop("body")


class SearchLog:
    """A page log whose validation results and search outcomes are computed once and shared by all derived views."""

    def __init__(self, log: DataFrame):
        self._log = log
        validated = validate_pages(ensure_min_partitions(log.drop("fetched_at")))
        self._pages = materialize(
            validated.withColumn("body_bytes", F.octet_length("body")).drop("body")
        )
        self._stops = Lookup.of(
            resolve_search_outcomes(self._pages.withColumn("first_page", F.lit(0)))
        )

    def _accepted(self) -> DataFrame:
        pages_with_outcomes = self._stops.attach_to(self._pages, ["search_id"])
        return pages_with_outcomes.where("page >= 0 AND page < stop_page").select(
            self._pages.columns
        )

    def accepted_pages(self) -> DataFrame:
        """Return the deduplicated accepted pages with their validation columns."""
        return self._accepted().drop("body_bytes").distinct()

    def accepted_bodies(self) -> DataFrame:
        """Return (`search_id`, `page`, `run_date`, `tag`, `body`) for the deduplicated accepted pages.

        Bodies are shuffled once, into hash buckets within each day. This co-locates each body with its duplicates
        and its acceptance flag, and leaves the rows partitioned for writing a few files per day.
        """
        daily_sizes = self._pages.groupBy("run_date").agg(F.sum("body_bytes")).collect()
        bucket_counts = (
            F.lit(value)
            for day, size in daily_sizes
            for value in (day, math.ceil((size or 1) / _BYTES_PER_SLICE))
        )
        num_buckets = F.coalesce(
            F.create_map(*bucket_counts).cast("map<date, int>")[F.col("run_date")],
            F.lit(1),
        )
        keys = [*PAGE_KEY, "run_date", "tag"]
        bodies = self._log.where(F.col("status") == HTTP_OK).select(
            *keys, "body", F.lit(False).alias("accepted")
        )
        accepted_keys = self._accepted().select(*keys, F.lit(True).alias("accepted"))
        combined = bodies.unionByName(accepted_keys, allowMissingColumns=True)
        partitioned = combined.withColumn(
            "slice", F.pmod(F.xxhash64(*PAGE_KEY), num_buckets)
        ).repartition("run_date", "slice")
        pages = partitioned.groupBy("slice", *keys).agg(
            F.max("body").alias("body"), F.bool_or("accepted").alias("accepted")
        )
        return pages.where("accepted").select(*keys, "body")

    def records(self) -> DataFrame:
        """Return one row per item on the accepted pages. Vacancies are not deduplicated."""
        return explode_page_items(self.accepted_bodies())

    def searches(self) -> DataFrame:
        """Return each search's outcome with its minimum `run_date` and `tag`, and the `found` value from page 0."""
        search_metadata = self._pages.groupBy("search_id").agg(
            F.min("run_date").alias("run_date"),
            F.min("tag").alias("tag"),
            F.expr("max(IF(page = 0 AND sound, found, NULL)) AS found"),
        )
        return search_metadata.join(self._stops.table, "search_id")

    def failures(self) -> DataFrame:
        """Return incomplete searches with their run date, tag, failed page and HTTP status."""
        failed = self.searches().where("outcome != 'complete'").drop("found")
        return failed.withColumnsRenamed({"stop_page": "page", "stop_status": "status"})
