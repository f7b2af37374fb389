"""Vacancy publication times and observation history across dumps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancyflow.functions.evaluation import with_pushdown_barrier
from vacancyflow.functions.text import all_non_empty
from vacancyflow.functions.times import dates_between, local_date, parse_iso_timestamp


def drop_missing_ids(raw: DataFrame) -> DataFrame:
    """Drop rows with a null or empty `id`. IDs are compared as exact strings."""
    return raw.where(all_non_empty("id"))


def extract_publications(raw: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select `id`, the SQL expressions in `extra_exprs`, `published_ts` and its UTC date `publish_day`
    from rows with an ID and a parseable publication time. Duplicates are kept.
    """
    selected = drop_missing_ids(raw).selectExpr("id", *extra_exprs, "published_at")
    parsed = selected.withColumn(
        "published_ts", with_pushdown_barrier(parse_iso_timestamp("published_at"))
    ).drop("published_at")
    return parsed.where("published_ts IS NOT NULL").withColumn(
        "publish_day", local_date("published_ts")
    )


def build_dump_calendar(raw: DataFrame) -> DataFrame:
    """Return one row per distinct `dump_date`, with its `previous_date` and an `is_last` flag."""
    date_window = Window.orderBy("dump_date")
    return (
        raw.select("dump_date")
        .distinct()
        .select(
            "dump_date",
            F.lag("dump_date").over(date_window).alias("previous_date"),
            F.lead("dump_date").over(date_window).isNull().alias("is_last"),
        )
    )


def get_daily_observations(raw: DataFrame) -> DataFrame:
    """Return one row per `id` and `dump_date`, with the ID's previous observation date in `seen_before`.

    Each ID has at most one distinct date per day regardless of duplicates, so its dates fit in a single row.
    """
    dates_by_id = (
        drop_missing_ids(raw)
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("dump_date")).alias("dates"))
    )
    date_pairs_sql = "inline(transform(dates, (day, place) -> (day, get(dates, place - 1)))) AS (dump_date, seen_before)"
    return dates_by_id.selectExpr("id", date_pairs_sql)


def first_dump_date(raw: DataFrame) -> Column:
    """Return the earliest `dump_date` as a scalar subquery."""
    return raw.agg(F.min("dump_date")).scalar()


def last_dump_date(raw: DataFrame) -> Column:
    """Return the latest `dump_date` as a scalar subquery."""
    return raw.agg(F.max("dump_date")).scalar()


def sum_daily_active_weights(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the `weight` of active periods (`first_day` to `last_day`, inclusive) per group and `day`.

    Returns the sum as `level`, plus the weight `starting` and `ending` that day. Days with a zero sum are omitted.
    Only period boundaries are shuffled, and each group has at most one row per day.
    """
    boundaries_sql = "stack(2, first_day, weight, 0, last_day, 0, weight) AS (edge, starting, ending)"
    by_boundary = periods.selectExpr(*keys, boundaries_sql).groupBy(*keys, "edge")
    boundary_totals = by_boundary.agg(
        F.sum("starting").alias("starting"), F.sum("ending").alias("ending")
    )
    window = Window.partitionBy(*keys).orderBy("edge")
    running_totals = boundary_totals.withColumns(
        {
            "carried": F.expr("sum(starting - ending)").over(window),
            "next_edge": F.lead("edge").over(window),
        }
    )
    daily_totals = running_totals.withColumn(
        "day",
        F.explode(
            dates_between("edge", F.expr("IF(carried = 0, edge, next_edge - 1)"))
        ),
    )
    return daily_totals.selectExpr(
        *keys,
        "day",
        "carried + IF(day = edge, ending, 0) AS level",
        "IF(day = edge, starting, 0) AS starting",
        "IF(day = edge, ending, 0) AS ending",
    ).where("level != 0")
