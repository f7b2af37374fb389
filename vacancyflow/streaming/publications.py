"""Streaming aggregations of publication activity from raw records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vacancyflow.functions.text import all_non_empty
from vacancyflow.operators.sightings import (
    sum_daily_active_weights,
    extract_publications,
)
from vacancyflow.sinks.batches import KeyedTable
from vacancyflow.storage import materialize
from vacancyflow.streaming.runner import StreamJob, foreach_batch_writer, upsert_writer
from vacancyflow.streaming.spells import ActivityPeriods

# The crawler requests vacancies published within this many days.
SEARCH_PERIOD_DAYS = 30
SESSION_GAP_SECONDS = 30 * 60


class HourlyPublications(StreamJob):
    """Counts distinct publications per region and UTC hour.

    Rows dumped after their search period expired are excluded and written to `stale` with all their columns.
    """

    _STALE = f"datediff(dump_date, publish_day) > {SEARCH_PERIOD_DAYS}"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = "region_name string, hour_start timestamp, publication_count bigint"
        self._counts = KeyedTable(
            spark, f"{root}/counts", schema, ("region_name", "hour_start")
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        fresh = extract_publications(
            stream, "dump_date", "area.name AS region_name"
        ).where(f"NOT {self._STALE}")
        hour_start = F.expr(
            "timestamp_seconds(floor(unix_seconds(published_ts) / 3600) * 3600) AS hour_start"
        )
        deduplicated = fresh.select("id", "region_name", "published_ts").distinct()
        counts = deduplicated.groupBy("region_name", hour_start).agg(
            F.count("*").alias("publication_count")
        )
        stale = (
            extract_publications(stream, "dump_date", "struct(*) AS whole_row")
            .where(self._STALE)
            .select("whole_row.*")
        )
        return {
            "counts": upsert_writer(self._counts, counts),
            "stale": stale.writeStream.format("parquet").option(
                "path", f"{self.root}/stale"
            ),
        }

    def read(self) -> DataFrame:
        """Return one row per region and hour that has publications."""
        return self._counts.read()


class SlidingDemand(StreamJob):
    """Counts distinct vacancies per region over the trailing 30-day window ending on each day.

    A built-in sliding window would store each id 30 times. Instead, an id is stored once per run of publications
    covering consecutive windows, and each batch increments only the windows that its ids newly fall into.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._spells = ActivityPeriods(
            spark, f"{root}/spells", ("region_name", "id"), SEARCH_PERIOD_DAYS
        )
        schema = "region_name string, last_day date, vacancy_count bigint"
        keys = ("region_name", "last_day")
        self._counts = KeyedTable(spark, f"{root}/counts", schema, keys, lookup_by=keys)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        publications = extract_publications(
            stream.where(all_non_empty("area.name")), "area.name AS region_name"
        )
        return {
            "counts": foreach_batch_writer(
                publications.selectExpr("region_name", "id", "publish_day AS day"),
                self._apply,
            )
        }

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        window_end_ranges = self._spells.extend(batch_df, batch_id).selectExpr(
            "region_name",
            "first_day",
            f"last_day + {SEARCH_PERIOD_DAYS - 1} AS last_day",
            "IF(removed, -1, 1) weight",
        )
        daily_weights = sum_daily_active_weights(window_end_ranges, ["region_name"])
        deltas = materialize(
            daily_weights.selectExpr("region_name", "day AS last_day", "level AS gain")
        )
        keys = list(self._counts.keys)
        totals = deltas.join(
            self._counts.read(batch_id, deltas.select(keys)), keys, "left"
        )
        self._counts.upsert(
            totals.selectExpr(
                *keys, "gain + coalesce(vacancy_count, 0) AS vacancy_count"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per region and window end date, for windows that have publications."""
        return self._counts.read()


class EmployerSessions(StreamJob):
    """Groups each employer's publications into sessions with gaps of at most 30 minutes.

    Publications in the same half-hour bucket always share a session, so they are pre-aggregated.
    Regardless of an employer's volume, at most 48 buckets per day are then sorted with its stored sessions.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = "employer_id string, session_start timestamp, session_end timestamp, publication_count bigint"
        keys = ("employer_id", "session_start")
        self._sessions = KeyedTable(
            spark, f"{root}/sessions", schema, keys, lookup_by=keys[:1]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        publications = extract_publications(
            stream.where(all_non_empty("employer.id")), "employer.id AS employer_id"
        )
        return {
            "sessions": foreach_batch_writer(
                publications.select("employer_id", "id", "published_ts").distinct(),
                self._apply,
            )
        }

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        half_hour = F.expr(
            f"floor(unix_seconds(published_ts) / {SESSION_GAP_SECONDS}) AS half_hour"
        )
        by_half_hour = batch_df.groupBy("employer_id", half_hour).agg(
            F.min("published_ts").alias("session_start"),
            F.max("published_ts").alias("session_end"),
            F.count("*").alias("publication_count"),
        )
        incoming = materialize(by_half_hour.drop("half_hour"))
        stored = self._sessions.read(batch_id, incoming.select("employer_id"))
        intervals = incoming.withColumn("stored", F.lit(False)).unionByName(
            stored.withColumn("stored", F.lit(True))
        )

        window = Window.partitionBy("employer_id").orderBy("session_start")
        max_prev_end = F.max(F.unix_micros("session_end")).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_gap_flag = intervals.withColumn(
            "paused",
            F.unix_micros("session_start") - max_prev_end
            > SESSION_GAP_SECONDS * 1_000_000,
        )
        sessions = (
            with_gap_flag.withColumn("session", F.count_if("paused").over(window))
            .groupBy("employer_id", "session")
            .agg(
                F.min("session_start").alias("start"),
                F.max("session_end").alias("session_end"),
                F.sum("publication_count").alias("publication_count"),
                F.expr(
                    "collect_list(IF(stored, session_start, NULL)) AS stored_starts"
                ),
                F.expr("bool_and(stored) AS untouched"),
            )
        )
        # Upsert each changed session by its start time and delete the sessions merged into it.
        starts_expr = (
            "explode(array_union(array(start), stored_starts)) AS session_start"
        )
        changes = sessions.where("NOT untouched").selectExpr("*", starts_expr)
        columns = ["employer_id", "session_start", "session_end", "publication_count"]
        self._sessions.upsert(
            changes.selectExpr(*columns, "session_start != start AS removed"), batch_id
        )

    def read(self) -> DataFrame:
        """Return one row per session, with its first and last publication times."""
        return self._sessions.read()
