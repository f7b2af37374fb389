"""Forecast daily new vacancies per region as the typical weekday total times the region's recent share.

Individual regions are too noisy to estimate their own weekly seasonality. A recency-weighted median is
robust to holidays, missed crawls and the catch-up spikes that follow them.
"""

import math
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancyflow.functions.text import all_non_empty
from vacancyflow.models.training import report_metrics
from vacancyflow.sources.tables import empty_table
from vacancyflow.storage import materialize

TEST_DAYS = 7
# The full history is used, with each day's weight decaying exponentially at this half-life.
HALF_LIFE_DAYS = 28

_SCHEMA = "region_name string, forecast_date date, actual_count bigint, predicted_count double"


def count_new_vacancies(raw_df: DataFrame) -> DataFrame:
    """Count the vacancies (`ids`) first seen in each region on each `day`."""
    valid_df = raw_df.where(all_non_empty("id", "area.name")).selectExpr(
        "area.name AS region_name", "id", "dump_date"
    )
    first_seen_df = valid_df.groupBy("region_name", "id").agg(
        F.min("dump_date").alias("day")
    )
    return first_seen_df.groupBy("region_name", "day").agg(F.count("*").alias("ids"))


def _decay_weight(age_days: int | Column) -> float | Column:
    return 0.5 ** (age_days / HALF_LIFE_DAYS)


def _weighted_median_total(totals: dict[date, int], forecast_date: date) -> float:
    """Return the weighted median of the totals for the same weekday, falling back to all days if there are none."""
    days = [day for day in totals if day.weekday() == forecast_date.weekday()] or list(
        totals
    )
    days.sort(key=totals.get)
    cum_weights = list(
        accumulate(_decay_weight((max(days) - day).days) for day in days)
    )
    return float(
        next(
            (
                totals[day]
                for day, weight in zip(days, cum_weights)
                if weight >= cum_weights[-1] / 2
            ),
            0,
        )
    )


def backtest(raw_df: DataFrame, metrics_path: str) -> DataFrame:
    """Hold out the last seven days and forecast them for every region that has earlier data.

    Reports the sum of squared errors for the model and for a seasonal naive baseline that repeats the previous week.
    """
    first_day, last_day = raw_df.agg(F.min("dump_date"), F.max("dump_date")).first()
    if last_day is None:
        return empty_table(raw_df.sparkSession, _SCHEMA)
    test_days = [last_day - timedelta(days) for days in reversed(range(TEST_DAYS))]
    counts = materialize(count_new_vacancies(raw_df))
    is_train = F.col("day") < test_days[0]
    totals = dict(counts.where(is_train).groupBy("day").agg(F.sum("ids")).collect())
    train_end = max(totals, default=last_day)
    weighted_total = (
        math.fsum(
            total * _decay_weight((train_end - day).days)
            for day, total in totals.items()
        )
        or 1
    )
    # Decimal sums are order-independent, so the results are reproducible across runs.
    weighted_count = F.when(
        is_train, F.col("ids") * _decay_weight(F.datediff(F.lit(train_end), "day"))
    ).cast("decimal(36, 22)")
    # Exclude the first crawl day, when every existing vacancy appears to be new.
    totals.pop(first_day, None)
    predicted_totals = F.map_from_arrays(
        F.lit(test_days),
        F.lit([_weighted_median_total(totals, day) for day in test_days]),
    )

    last_two_weeks = F.when(
        F.col("day") >= test_days[0] - timedelta(7), F.struct("day", "ids")
    )
    regions = counts.groupBy("region_name").agg(
        F.bool_or(is_train).alias("known"),
        (F.sum(weighted_count).cast("double") / weighted_total).alias("share"),
        F.map_from_entries(F.collect_list(last_two_weeks)).alias("seen"),
    )
    forecasts = (
        regions.where("known")
        .select("*", F.explode(predicted_totals).alias("forecast_date", "total"))
        .selectExpr(
            "region_name",
            "forecast_date",
            "coalesce(seen[forecast_date], 0) AS actual_count",
            "share * total AS predicted_count",
            "coalesce(seen[forecast_date - 7], 0) AS week_before",
        )
    )
    metrics = forecasts.selectExpr(
        "sum(actual_count) AS test_ids",
        "sum(pow(predicted_count - actual_count, 2)) AS error",
        "sum(pow(week_before - actual_count, 2)) AS baseline_error",
    )
    report_metrics(metrics, metrics_path)
    return forecasts.drop("week_before")
