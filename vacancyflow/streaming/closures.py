"""Detect closed vacancies from their absence in the dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vacancyflow.operators.sightings import drop_missing_ids
from vacancyflow.sinks.batches import AppendTable
from vacancyflow.streaming.runner import StreamJob, foreach_batch_writer
from vacancyflow.streaming.spells import ActivityPeriods

ABSENT_DAYS = 7


class ClosedVacancies(StreamJob):
    """Marks a vacancy as closed once it has been absent from the dumps for seven calendar days.

    Each activity period without such a gap is stored as one row. Its end counts as a closure once the latest dump
    is seven days past it. A late-arriving dump can retract a closure by merging two periods.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._horizons = AppendTable(spark, f"{root}/horizons", "day date")
        self._spells = ActivityPeriods(spark, f"{root}/spells", ("id",), ABSENT_DAYS)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "closures": foreach_batch_writer(
                stream.selectExpr("id", "dump_date AS day"), self._apply
            )
        }

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._spells.extend(drop_missing_ids(batch_df), batch_id)
        self._horizons.write(batch_df.agg(F.max("day").alias("day")), batch_id)

    def read(self) -> DataFrame:
        """Return one row per closure, with the date the vacancy reopened, if any."""
        latest_dump_date = self._horizons.read().agg(F.max("day")).scalar()
        candidate_closures = self._spells.read().selectExpr(
            "id",
            "last_day AS last_seen",
            f"last_day + {ABSENT_DAYS} AS closed_on",
            "lead(first_day) OVER (PARTITION BY id ORDER BY first_day) AS reopened_on",
        )
        return candidate_closures.where(F.col("closed_on") <= latest_dump_date)
