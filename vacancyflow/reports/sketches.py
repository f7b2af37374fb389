"""Approximate aggregations over the full history, using mergeable sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancyflow.functions.text import all_non_empty
from vacancyflow.operators.cleaning import filter_valid_salaries

# 2^14 registers give HyperLogLog a standard error of 0.8 percent.
HLL_PRECISION = 14
# The inverse of a quantile's maximum relative rank error.
QUANTILE_ACCURACY = 1000
# A frequent-items sketch tracking this many values has a count error below 0.1 percent of the rows.
TRACKED_VALUES = 4096


def distinct_counts(raw: DataFrame) -> DataFrame:
    """Estimate distinct vacancies and employers per region and month; null marks a total over that column."""
    rows = raw.where("area.name IS NOT NULL").selectExpr(
        "area.name AS region_name",
        "trunc(dump_date, 'month') AS month_start",
        "nullif(id, '') AS id",
        "nullif(employer.id, '') AS employer_id",
    )
    sketches = rows.groupBy("region_name", "month_start").agg(
        F.hll_sketch_agg("id", HLL_PRECISION).alias("vacancies"),
        F.hll_sketch_agg("employer_id", HLL_PRECISION).alias("employers"),
    )
    return sketches.cube("region_name", "month_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("vacancies")).alias("vacancy_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("employers")).alias("employer_estimate"),
    )


def salary_quantiles(
    cleaned: DataFrame, percents: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Estimate the given salary percentiles per title, with a rank error of at most 0.1 percent."""
    quantiles = F.percentile_approx(
        "average_salary", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    by_title = filter_valid_salaries(cleaned).groupBy("vacancy_name")
    title_stats = by_title.agg(
        F.count("*").alias("row_count"), quantiles.alias("salaries")
    )
    pairs = F.explode(F.map_from_arrays(F.lit(list(percents)), "salaries")).alias(
        "percent", "salary"
    )
    return title_stats.select("*", pairs).select(
        "vacancy_name", "percent", "row_count", "salary"
    )


def find_heavy_hitters(
    raw: DataFrame,
    fields: Sequence[str] = ("name", "employer.name", "area.name"),
    min_share: float = 0.0075,
) -> DataFrame:
    """Find values with an estimated frequency of at least `min_share`, in one pass without shuffling input rows.

    Per-task sketches are merged in two stages, so each reducer receives about sqrt(number of tasks) sketches.
    """
    top_k = int(1 / min_share) + 2
    num_groups = math.isqrt(raw.rdd.getNumPartitions()) + 1
    sketches = (
        f"approx_top_k_accumulate({field}, {TRACKED_VALUES}) AS top{i}"
        for i, field in enumerate(fields)
    )
    grouped = raw.withColumn("group", F.spark_partition_id() % num_groups).groupBy(
        "group"
    )
    top_k_sql = ", ".join(
        f"'{field}', approx_top_k_estimate(approx_top_k_combine(top{i}, {TRACKED_VALUES}), {top_k})"
        for i, field in enumerate(fields)
    )
    partial = grouped.agg(F.count("*").alias("rows"), *map(F.expr, sketches))
    summary = partial.selectExpr("sum(rows) AS total", f"map({top_k_sql}) AS tops")
    values = summary.selectExpr("total", "explode(tops) AS (field, top)").selectExpr(
        "total", "field", "inline(top)"
    )
    heavy_hitters = values.where(f"item IS NOT NULL AND count >= {min_share} * total")
    return heavy_hitters.selectExpr("field", "item AS value", "count AS row_estimate")


def build_employer_sketches(raw: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of employer ids (`employers`) per region and dump."""
    rows = raw.where(all_non_empty("employer.id", "area.name"))
    return (
        rows.selectExpr(
            "area.name AS region_name", "dump_date", "employer.id AS employer_id"
        )
        .groupBy("region_name", "dump_date")
        .agg(F.hll_sketch_agg("employer_id", HLL_PRECISION).alias("employers"))
    )


def estimate_active_employers(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct employers per region and dump over a trailing window of `days` days, using only sketches.

    Multiple sketches for the same region and day are allowed, since their union counts each employer once.
    """
    trailing = (
        Window.partitionBy("region_name")
        .orderBy(F.unix_date("dump_date"))
        .rangeBetween(1 - days, 0)
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("employers").over(trailing)).alias(
        "employer_estimate"
    )
    estimates = sketches.select("region_name", "dump_date", estimate)
    return estimates.groupBy("region_name", "dump_date").agg(
        F.max("employer_estimate").alias("employer_estimate")
    )
