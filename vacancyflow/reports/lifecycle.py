"""Vacancy lifecycle reports: additions, updates and removals across dumps.

Every window function runs after an aggregation that leaves at most one row per group and calendar day, so
window partition size scales with the length of the history rather than the input row count.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vacancyflow.functions.money import SALARY_TOLERANCE
from vacancyflow.functions.text import all_non_empty
from vacancyflow.operators.cleaning import (
    flatten_vacancy,
    normalize_salary,
    filter_valid_salaries,
)
from vacancyflow.operators.sightings import (
    sum_daily_active_weights,
    build_dump_calendar,
    drop_missing_ids,
    last_dump_date,
    extract_publications,
    get_daily_observations,
)
from vacancyflow.operators.skew import join_lookup

REPOST_GAP_DAYS = 14


def _vacancy_history_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy("dump_date")


def version_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each vacancy's title and salary, with an exclusive `valid_to`.

    If a dump contains several states for a vacancy, the maximum by struct ordering is used.
    """
    state = F.max(F.struct("name", "salary_from", "salary_to", "currency")).alias(
        "state"
    )
    states = (
        flatten_vacancy(drop_missing_ids(raw), ["dump_date"])
        .groupBy("id", "dump_date")
        .agg(state)
    )
    changes = states.withColumn(
        "previous", F.lag("state").over(_vacancy_history_window())
    ).where("NOT state <=> previous")
    return changes.select(
        "id",
        F.row_number().over(_vacancy_history_window()).alias("version"),
        "state.*",
        F.col("dump_date").alias("valid_from"),
        F.lead("dump_date").over(_vacancy_history_window()).alias("valid_to"),
    )


def daily_changes(raw: DataFrame) -> DataFrame:
    """Count IDs added, removed and retained since the previous dump, and how many additions are relistings."""
    transitions = (
        get_daily_observations(raw)
        .groupBy("dump_date", "seen_before")
        .agg(F.count("*").alias("ids"))
    )
    counts = (
        build_dump_calendar(raw)
        .join(transitions, "dump_date", "left")
        .groupBy("dump_date", "previous_date")
        .agg(
            F.expr("coalesce(sum(ids), 0) AS listed"),
            F.expr("sum(IF(seen_before = previous_date, ids, 0)) AS kept"),
            F.expr("sum(IF(seen_before < previous_date, ids, 0)) AS returned"),
        )
    )
    removed_expr = "lag(listed, 1, 0) OVER (ORDER BY dump_date) - kept AS removed"
    return counts.selectExpr(
        "dump_date",
        "previous_date",
        "listed - kept AS added",
        removed_expr,
        "kept",
        "returned",
    )


def salary_revisions(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Return changes in each vacancy's highest daily salary since the last dump in which it had a valid salary."""
    valid_salaries = filter_valid_salaries(
        normalize_salary(drop_missing_ids(raw), rates, ["dump_date"])
    )
    daily_salaries = valid_salaries.groupBy("id", "dump_date").agg(
        F.max("average_salary").alias("new_salary")
    )
    with_previous = daily_salaries.select(
        "id",
        "dump_date",
        F.lag("dump_date").over(_vacancy_history_window()).alias("previous_date"),
        F.lag("new_salary").over(_vacancy_history_window()).alias("old_salary"),
        "new_salary",
    )
    revisions = with_previous.where(
        f"abs(new_salary - old_salary) > {SALARY_TOLERANCE}"
    )
    return revisions.selectExpr("*", "new_salary / old_salary AS ratio")


def listing_periods(raw: DataFrame) -> DataFrame:
    """Return each period of consecutive dumps that list a vacancy. Days without a dump do not end a period."""
    observations = join_lookup(
        get_daily_observations(raw), build_dump_calendar(raw), ["dump_date"]
    )
    period_id = (
        F.expr("sum(IF(seen_before = previous_date, 0, 1))")
        .over(_vacancy_history_window())
        .cast("int")
    )
    return (
        observations.withColumn("spell", period_id)
        .groupBy("id", "spell")
        .agg(
            F.min("dump_date").alias("first_seen"),
            F.max("dump_date").alias("last_seen"),
            F.count("*").cast("int").alias("dump_count"),
            F.bool_or("is_last").alias("still_open"),
        )
    )


def _lifetimes(raw: DataFrame, field: str, alias: str) -> DataFrame:
    """Return each ID's first and last dump dates and the minimum of `field`, named `alias`."""
    return (
        drop_missing_ids(raw)
        .select("id", "dump_date", F.col(field).alias(alias))
        .groupBy("id")
        .agg(
            F.min(alias).alias(alias),
            F.min("dump_date").alias("first_day"),
            F.max("dump_date").alias("last_day"),
        )
    )


def open_by_day(raw: DataFrame) -> DataFrame:
    """Count open vacancies per region and calendar day. A vacancy is open from its first to its last dump."""
    periods = _lifetimes(raw, "area.name", "region_name").withColumn("weight", F.lit(1))
    return sum_daily_active_weights(periods, ["region_name"]).toDF(
        "region_name", "open_date", "open_count", "opened", "closing"
    )


def survival_curve(raw: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of days listed per experience label. IDs in the last dump are censored."""
    vacancies = _lifetimes(raw, "experience.name", "label").select(
        "label",
        F.expr("datediff(last_day, first_day) + 1 AS duration"),
        (F.col("last_day") == last_dump_date(raw)).alias("still_open"),
    )
    event_counts = vacancies.groupBy("label", "duration").agg(
        F.expr("count_if(NOT still_open) AS closed"),
        F.expr("count_if(still_open) AS censored"),
    )
    label_window = Window.partitionBy("label")
    at_risk = F.expr("sum(closed + censored)").over(
        label_window.orderBy(F.desc("duration"))
    )
    survival_probability = F.product(F.expr("1 - closed / at_risk")).over(
        label_window.orderBy("duration")
    )
    risk_table = event_counts.select(
        "label", "duration", at_risk.alias("at_risk"), "closed", "censored"
    )
    return risk_table.withColumn("survival", survival_probability)


def repost_chains(raw: DataFrame, max_gap_days: int = REPOST_GAP_DAYS) -> DataFrame:
    """Find chains of two or more IDs with the same employer, title and area, with gaps of at most `max_gap_days`."""
    job_keys = ["employer_id", "name", "area_id"]
    valid_rows = raw.where(all_non_empty("id", "employer.id", "name", "area.id"))
    listings = (
        valid_rows.selectExpr(
            "id",
            "employer.id AS employer_id",
            "name",
            "area.id AS area_id",
            "dump_date",
        )
        .groupBy(*job_keys, "id")
        .agg(
            F.min("dump_date").alias("first_day"), F.max("dump_date").alias("last_day")
        )
    )
    # Listings that start on the same day always share a chain, so aggregate them to one row before windowing.
    daily_listings = listings.groupBy(*job_keys, "first_day").agg(
        F.min("id").alias("id"),
        F.count("*").alias("listings"),
        F.max("last_day").alias("last_day"),
    )
    job_window = Window.partitionBy(*job_keys).orderBy("first_day")
    max_previous_end = F.max("last_day").over(
        job_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gaps = daily_listings.withColumn(
        "pause", F.datediff("first_day", max_previous_end)
    )
    chains = (
        with_gaps.withColumn(
            "chain", F.count_if(F.col("pause") > max_gap_days).over(job_window)
        )
        .groupBy(*job_keys, "chain")
        .agg(
            F.min_by("id", "first_day").alias("first_id"),
            F.sum("listings").alias("listing_count"),
            F.min("first_day").alias("first_seen"),
            F.max("last_day").alias("last_seen"),
        )
    )
    return chains.where("listing_count > 1").drop("chain")


def publication_lag(raw: DataFrame) -> DataFrame:
    """Compute the distribution of days from a vacancy's first publication to its first dump."""
    lag_days = F.datediff(F.min("dump_date"), F.min("publish_day")).alias("lag_days")
    vacancy_lags = extract_publications(raw, "dump_date").groupBy("id").agg(lag_days)
    counts = vacancy_lags.groupBy("lag_days").agg(F.count("*").alias("vacancy_count"))
    share_expr = "sum(vacancy_count) OVER (ORDER BY lag_days) / sum(vacancy_count) OVER () AS cumulative_share"
    return counts.selectExpr("*", share_expr)
