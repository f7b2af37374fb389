"""Tables updated incrementally from each new dump, without reprocessing older dumps."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacancyflow.functions.hashing import FINGERPRINT_TYPE
from vacancyflow.operators.cleaning import clean_with_fingerprints, flatten_vacancy
from vacancyflow.operators.marts import MART_KEYS
from vacancyflow.operators.sightings import drop_missing_ids
from vacancyflow.reports.sketches import (
    estimate_active_employers,
    build_employer_sketches,
)
from vacancyflow.sinks.batches import AppendTable, KeyedTable
from vacancyflow.storage import materialize


class CurrentVacancies:
    """The latest state of each vacancy. Merges are idempotent and order-independent."""

    # Rows are compared on these columns in order; the greatest row is the latest state.
    _PRECEDENCE = (
        "last_seen",
        "published_at",
        "salary_from",
        "salary_to",
        "currency",
        "name",
        "employer_name",
        "region_name",
    )
    _SCHEMA = """id string, name string, employer_name string, region_name string, salary_from double,
                 salary_to double, currency string, published_at string, first_seen date, last_seen date"""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, self._SCHEMA, ("id",), lookup_by=("id",))

    def merge(self, raw: DataFrame) -> None:
        """Upsert vacancies from one or more dumps by ID, writing only new or changed rows."""
        state = F.struct(*self._PRECEDENCE)
        vacancies = flatten_vacancy(drop_missing_ids(raw), ["dump_date AS last_seen"])
        incoming = vacancies.groupBy("id").agg(
            F.min("last_seen").alias("first_seen"), F.max(state).alias("state")
        )
        existing = self._table.read(matching=vacancies.select("id"))
        previous_states = existing.select(
            "id", F.col("first_seen").alias("old_first_seen"), state.alias("old_state")
        )
        changed = incoming.join(previous_states, "id", "left").where(
            "old_state IS NULL OR state > old_state OR first_seen < old_first_seen"
        )
        merged = changed.selectExpr(
            "id",
            "least(first_seen, old_first_seen) AS first_seen",
            "greatest(state, old_state) AS state",
        )
        self._table.upsert(
            merged.select("id", "first_seen", "state.*"), self._table.next_batch()
        )

    def read(self) -> DataFrame:
        """Return one row per ID, with the first and last dump dates on which it appeared."""
        return self._table.read()


class IncrementalSalaryMart:
    """Incremental salary and demand mart with a change history. Dumps must be applied in date order.

    The state consists of every counted record's fingerprint, plus a count and sum per title and region. The mart is
    written last and commits the run; uncommitted data in the other tables is ignored and later overwritten.
    """

    _PAIR = "vacancy_name string, region_name string"
    _TOTALS = "demand_count bigint, salary_sum double"

    def __init__(self, spark: SparkSession, root: str):
        counted_schema = f"fingerprint {FINGERPRINT_TYPE}, dump_date date, {self._PAIR}, average_salary double"
        self._counted = AppendTable(
            spark, f"{root}/counted", counted_schema, lookup_by=("fingerprint",)
        )
        history_schema = (
            f"dump_date date, {self._PAIR}, new_rows bigint, {self._TOTALS}"
        )
        self._history = AppendTable(spark, f"{root}/history", history_schema)
        self._mart = KeyedTable(
            spark,
            f"{root}/mart",
            f"{self._PAIR}, {self._TOTALS}",
            MART_KEYS,
            lookup_by=MART_KEYS,
        )

    def apply(self, raw: DataFrame, rates: DataFrame) -> None:
        """Update the mart from one or more dumps, counting only records not seen in an earlier dump."""
        run_id = self._mart.next_batch()
        by_record = clean_with_fingerprints(raw, rates).groupBy(
            "fingerprint", *MART_KEYS, "average_salary"
        )
        records = by_record.agg(F.min("dump_date").alias("dump_date"))
        if run_id:
            records = materialize(records)
            existing_records = self._counted.read(
                before=run_id, matching=records.select("fingerprint")
            )
            records = records.join(
                existing_records.select("fingerprint"), "fingerprint", "left_anti"
            )
        new_records = self._counted.write(records, run_id)

        deltas = new_records.groupBy("dump_date", *MART_KEYS).agg(
            F.count("*").alias("new_rows"), F.sum("average_salary").alias("new_salary")
        )
        existing_totals = self._mart.read(matching=new_records.select(*MART_KEYS))
        cumulative_window = Window.partitionBy(*MART_KEYS).orderBy("dump_date")
        total_exprs = {
            "demand_count": F.expr("coalesce(demand_count, 0)")
            + F.sum("new_rows").over(cumulative_window),
            "salary_sum": F.expr("coalesce(salary_sum, 0)")
            + F.sum("new_salary").over(cumulative_window),
        }
        running_totals = (
            deltas.join(existing_totals, list(MART_KEYS), "left")
            .withColumns(total_exprs)
            .drop("new_salary")
        )
        changes = self._history.write(running_totals, run_id)
        latest_totals = (
            F.max_by(column, "dump_date").alias(column) for column in total_exprs
        )
        self._mart.upsert(changes.groupBy(*MART_KEYS).agg(*latest_totals), run_id)

    def read(self) -> DataFrame:
        """Return the current `demand_count` and `average_salary` per title and region."""
        return self._with_mean(self._mart.read())

    def history(self) -> DataFrame:
        """Return the new row count and running totals for each dump date, title and region with new rows."""
        return self._with_mean(self._history.read(before=self._mart.next_batch()))

    @staticmethod
    def _with_mean(totals: DataFrame) -> DataFrame:
        return totals.withColumn(
            "average_salary", F.expr("salary_sum / demand_count")
        ).drop("salary_sum")


class ActiveEmployers:
    """Daily sketches of hiring employers per region, used to estimate rolling distinct counts."""

    def __init__(self, spark: SparkSession, path: str):
        self._summaries = AppendTable(
            spark, path, "region_name string, dump_date date, employers binary"
        )

    def add(self, raw: DataFrame) -> None:
        """Append sketches for one or more dumps. Adding the same dump twice does not affect the estimates."""
        self._summaries.write(
            build_employer_sketches(raw), self._summaries.next_batch()
        )

    def estimates(self, days: int = 30, since: date | None = None) -> DataFrame:
        """Estimate distinct employers per region and dump date over a trailing window of `days` days.

        With `since`, return only dates on or after it and read only the sketches their windows need.
        """
        if since is None:
            return estimate_active_employers(self._summaries.read(), days)
        sketches = self._summaries.read().where(
            F.col("dump_date") > since - timedelta(days)
        )
        return estimate_active_employers(sketches, days).where(
            F.col("dump_date") >= since
        )
