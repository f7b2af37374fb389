"""Reporting warehouse with daily facts and dimensions that have stable surrogate keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyflow.functions.times import on_days
from vacancyflow.operators.cleaning import clean_vacancies
from vacancyflow.operators.skew import Lookup
from vacancyflow.sinks.batches import AppendTable
from vacancyflow.sinks.files import append_by_day
from vacancyflow.sources.tables import empty_table
from vacancyflow.storage import glob, materialize_iteration

# Maps each dimension to its source column in the cleaned data.
DIMENSIONS = {
    "title": "vacancy_name",
    "employer": "employer_name",
    "region": "region_name",
}

_MEASURES = ("dump_date", "vacancy_id", "average_salary")
_DIMENSION_KEYS = [f"{name}_key" for name in DIMENSIONS]
_FACTS_SCHEMA = f"dump_date date, vacancy_id bigint, average_salary double, {', '.join(f'{key} bigint' for key in _DIMENSION_KEYS)}"


class Warehouse:
    """A star schema under `root`: three dimension tables and a fact table partitioned by `dump_date`.

    A load writes new dimension members, then facts, and finally commits its dates. Readers see only facts for
    committed dates, so an interrupted load has no visible effect beyond unused members and is safe to rerun.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._facts = spark, f"{root}/facts"
        self._loads = AppendTable(spark, f"{root}/loads", "dump_date date, batch int")
        schema = "member string, member_key bigint, added_by int"
        self.dimensions = {
            name: AppendTable(spark, f"{root}/{name}", schema, lookup_by=("member",))
            for name in DIMENSIONS
        }

    def _keys_for(
        self, dimension: AppendTable, members: DataFrame, load_id: int
    ) -> Lookup:
        """Return (`member`, `member_key`) for the distinct `members`, inserting new ones above the current max key."""
        members = materialize_iteration(members, "members")
        new_df = members.join(dimension.read(matching=members), "member", "left_anti")
        next_key = (
            dimension.read().selectExpr("coalesce(max(member_key), 0) + 1").first()[0]
        )
        key_expr = f"monotonically_increasing_id() + {next_key} AS member_key"
        # The keys depend on row order, so materialize them before a shuffle retry can mix two different orderings.
        keyed_df = materialize_iteration(
            new_df.selectExpr("member", key_expr, f"{load_id} AS added_by"), "members"
        )
        dimension.write(keyed_df, dimension.next_batch())
        return Lookup.of(dimension.read(matching=members).drop("added_by"))

    def load(self, raw_df: DataFrame, rates: DataFrame) -> None:
        """Append facts for the dumps in `raw_df` that are not loaded yet, cleaning each dump independently."""
        load_id = max(self._loads.next_batch(), 1)
        raw_df = raw_df.where(
            ~on_days(
                "dump_date", [row.dump_date for row in self._loads.read().collect()]
            )
        )
        cleaned_df = clean_vacancies(raw_df, rates, per=["dump_date"])
        facts = cleaned_df = materialize_iteration(
            cleaned_df.select(*_MEASURES, *DIMENSIONS.values()), "facts"
        )
        for name, col in DIMENSIONS.items():
            keys = self._keys_for(
                self.dimensions[name],
                cleaned_df.selectExpr(f"{col} AS member").distinct(),
                load_id,
            )
            facts = keys.renamed(col, f"{name}_key").attach_to(facts, [col], "left")
        non_null_keys = (
            F.coalesce(key, F.raise_error(f"a fact has no {key}")).alias(key)
            for key in _DIMENSION_KEYS
        )
        append_by_day(
            facts.select(*_MEASURES, *non_null_keys), self._facts, "dump_date", load_id
        )
        self._loads.write(
            raw_df.select("dump_date").distinct().withColumn("batch", F.lit(load_id)),
            load_id,
        )

    def facts(self) -> DataFrame:
        """Return the facts of all committed loads, each with its date, ID, salary and three dimension keys."""
        if not glob(self._spark, f"{self._facts}/dump_date=*"):
            return empty_table(self._spark, _FACTS_SCHEMA)
        all_facts = self._spark.read.schema(f"{_FACTS_SCHEMA}, batch int").parquet(
            self._facts
        )
        return Lookup.of(self._loads.read()).matching(all_facts).drop("batch")

    def members(self) -> DataFrame:
        """Return every dimension member with its earliest fact date, fact count and average salary."""
        stack_args = ", ".join(f"'{name}', {name}_key" for name in DIMENSIONS)
        long_df = self.facts().selectExpr(
            f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, member_key)", "*"
        )
        member_stats = long_df.groupBy("dimension", "member_key").agg(
            F.min("dump_date").alias("first_date"),
            F.count("*").alias("fact_count"),
            F.avg("average_salary").alias("average_salary"),
        )
        tables = [
            table.read().select(F.lit(name).alias("dimension"), "*")
            for name, table in self.dimensions.items()
        ]
        members = reduce(lambda acc, df: acc.union(df), tables)
        enriched_df = members.join(
            member_stats, ["dimension", "member_key"], "left"
        ).fillna(0, "fact_count")
        return enriched_df.select(
            *members.columns, "first_date", "fact_count", "average_salary"
        )
