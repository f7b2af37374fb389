"""Track activity periods per key, for results that late-arriving data can revise."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacancyflow.schemas import SchemaError
from vacancyflow.sinks.batches import KeyedTable
from vacancyflow.storage import materialize


class ActivityPeriods:
    """Stores one row (`keys`, `first_day`, `last_day`) per run of days that are at most `gap` days apart.

    A key that recurs daily occupies one row, however long it stays active. A batch reads only periods that end no
    more than `gap` days before its earliest day. Files are sorted so that the Parquet reader can skip older periods.
    """

    def __init__(self, spark: SparkSession, path: str, keys: tuple[str, ...], gap: int):
        self._keys, self._gap = keys, gap
        schema = ", ".join(
            [*(f"{key} string" for key in keys), "first_day date", "last_day date"]
        )
        primary_key = (*keys, "first_day", "last_day")
        self._table = KeyedTable(
            spark, path, schema, primary_key, lookup_by=keys, sort_by=("last_day",)
        )

    def read(self) -> DataFrame:
        """Return all activity periods."""
        return self._table.read()

    def near(self, days: DataFrame, batch_id: int) -> DataFrame:
        """Return periods from earlier batches that may merge with the given (`keys`, `day`) rows."""
        min_epoch_day = days.agg(F.min(F.unix_date("day"))).first()[0] or 0
        stored_periods = self._table.read(batch_id, days.select(*self._keys))
        return stored_periods.where(
            F.col("last_day") >= F.date_from_unix_date(F.lit(min_epoch_day - self._gap))
        )

    def extend(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch of (`keys`, `day`) rows. Return the new periods, plus replaced ones flagged as `removed`.

        Only state from earlier batches is read, so replaying a batch gives the same rows. The input is deduplicated
        to one row per key and day before sorting.
        """
        if self._table.next_batch() < batch_id:
            raise SchemaError(
                f"{self._table.path} lacks the batches that the stream has passed; start a new folder"
            )
        days = materialize(batch_df.select(*self._keys, "day").distinct())
        incoming = days.selectExpr(
            *self._keys, "day AS first_day", "day AS last_day", "false AS stored"
        )
        intervals = incoming.union(
            self.near(days, batch_id).withColumn("stored", F.lit(True))
        )

        window = Window.partitionBy(*self._keys).orderBy("first_day")
        max_prev_end = F.max("last_day").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_gap_flag = intervals.withColumn(
            "paused", F.datediff("first_day", max_prev_end) > self._gap
        )
        merged = (
            with_gap_flag.withColumn("number", F.count_if("paused").over(window))
            .groupBy(*self._keys, "number")
            .agg(
                F.expr(
                    "array(struct(min(first_day) AS first_day, max(last_day) AS last_day)) AS new"
                ),
                F.expr(
                    "collect_list(IF(stored, struct(first_day, last_day), NULL)) AS old"
                ),
            )
        )
        exploded = merged.where("new != old").selectExpr(
            *self._keys, "posexplode(concat(new, old)) AS (place, spell)"
        )
        changes = materialize(
            exploded.selectExpr(*self._keys, "spell.*", "place > 0 AS removed")
        )
        self._table.upsert(changes, batch_id)
        return changes
