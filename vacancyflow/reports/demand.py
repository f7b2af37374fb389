"""Vacancy demand reports by region, time and title."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancyflow.functions.text import all_non_empty
from vacancyflow.functions.times import (
    dates_between,
    iso_weekday,
    local_date,
    local_hour,
)
from vacancyflow.operators.graphs import collect_ancestors
from vacancyflow.operators.ranks import top_per_group
from vacancyflow.operators.sightings import (
    first_dump_date,
    drop_missing_ids,
    extract_publications,
)
from vacancyflow.operators.skew import join_lookup
from vacancyflow.storage import materialize

RECRUITERS_ZONE = "Europe/Moscow"


def top_titles(raw: DataFrame, count: int = 10) -> DataFrame:
    """Return each region's top titles by distinct ID count, with their share of the sum over all its titles."""
    title_counts = materialize(
        raw.where(all_non_empty("id", "name", "area.name"))
        .selectExpr("area.name AS region_name", "name AS vacancy_name", "id")
        .groupBy("region_name", "vacancy_name")
        .agg(F.count_distinct("id").alias("vacancy_count"))
    )
    region_totals = title_counts.groupBy("region_name").agg(
        F.sum("vacancy_count").alias("total")
    )
    top_ranked = top_per_group(
        title_counts, ["region_name"], [F.desc("vacancy_count"), "vacancy_name"], count
    )
    return top_ranked.join(region_totals, "region_name").selectExpr(
        "region_name",
        "position",
        "vacancy_name",
        "vacancy_count",
        "vacancy_count / total AS share",
    )


def activity_by_hour(raw: DataFrame, tz: str = RECRUITERS_ZONE) -> DataFrame:
    """Count distinct publications for each of the 168 hours of the week."""
    publications = extract_publications(raw).select("id", "published_ts").distinct()
    local_times = publications.select(
        iso_weekday(local_date("published_ts", tz)).alias("weekday"),
        local_hour("published_ts", tz).alias("hour"),
    )
    hour_grid = raw.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id DIV 24 + 1)", "int(id % 24)", "0"
    )
    by_hour = (
        local_times.withColumn("count", F.lit(1))
        .union(hour_grid)
        .groupBy("weekday", "hour")
    )
    counts = by_hour.agg(F.sum("count").alias("publication_count"))
    return counts.selectExpr(
        "*", "try_divide(publication_count, sum(publication_count) OVER ()) AS share"
    )


def weekly_trend(cleaned: DataFrame) -> DataFrame:
    """Count distinct vacancies per title and publication week, with weekly growth and a four-week moving average."""
    publication_week = F.expr("trunc(make_date(year, month, day), 'week') AS week")
    counts = cleaned.groupBy("vacancy_name", publication_week).agg(
        F.count_distinct("vacancy_id").alias("ids")
    )
    title_window = Window.partitionBy("vacancy_name")
    fill_end = F.coalesce(
        F.date_sub(F.lead("week").over(title_window.orderBy("week")), 7), "week"
    )
    filled_counts = (
        counts.withColumn("until", fill_end)
        .withColumn("week_start", F.explode(dates_between("week", "until", 7)))
        .selectExpr(
            "vacancy_name",
            "week_start",
            "IF(week_start = week, ids, 0) AS vacancy_count",
        )
    )
    week_window = title_window.orderBy("week_start")
    previous_count = F.lag("vacancy_count").over(week_window)
    return filled_counts.select(
        "*",
        previous_count.alias("previous_count"),
        F.try_divide("vacancy_count", previous_count).alias("growth"),
        F.avg("vacancy_count")
        .over(week_window.rowsBetween(-3, 0))
        .alias("moving_average"),
    )


def detect_demand_spikes(
    raw: DataFrame, weeks: int = 4, factor: float = 2.0, min_count: int = 5
) -> DataFrame:
    """Find days when a region's vacancy count exceeds `factor` times its trailing mean for that weekday.

    The first `weeks` weeks of the crawl are excluded because their baseline is incomplete.
    """
    publications = extract_publications(
        raw.where(all_non_empty("area.name")), "area.name AS region_name"
    )
    daily_counts = publications.groupBy("region_name", "publish_day").agg(
        F.count_distinct("id").alias("vacancy_count")
    )
    weekday_window = Window.partitionBy(
        "region_name", F.weekday("publish_day")
    ).orderBy(F.unix_date("publish_day"))
    trailing_sum = F.sum("vacancy_count").over(
        weekday_window.rangeBetween(-7 * weeks, -1)
    )
    with_baseline = daily_counts.withColumn(
        "baseline", F.coalesce(trailing_sum, F.lit(0)) / weeks
    )
    eligible_days = with_baseline.where(
        F.datediff("publish_day", first_dump_date(raw)) >= 7 * weeks
    )
    return eligible_days.where(
        f"vacancy_count >= {min_count} AND vacancy_count > {factor} * baseline"
    )


def area_rollup(raw: DataFrame, areas: DataFrame) -> DataFrame:
    """Count distinct vacancies per area, both directly and including all descendant areas.

    Vacancies are pre-aggregated by their set of listed areas (usually just one), and only those sets are
    rolled up the hierarchy. A vacancy listed in two towns therefore counts once for their country.
    """
    tree = collect_ancestors(areas.selectExpr("area_id AS node", "parent_id AS parent"))
    matched = join_lookup(
        drop_missing_ids(raw).selectExpr("id", "area.id AS node"),
        tree.select("node"),
        ["node"],
    )
    vacancies = matched.groupBy("id").agg(
        F.sort_array(F.collect_set("node")).alias("areas")
    )
    area_sets = materialize(
        vacancies.groupBy("areas").agg(F.count("*").alias("vacancies"))
    )
    area_set_ancestors = (
        join_lookup(area_sets.withColumn("node", F.explode("areas")), tree, ["node"])
        .selectExpr("areas", "vacancies", "node", "explode(ancestors) AS area_id")
        .groupBy("areas", "vacancies", "area_id")
        .agg(F.expr("bool_or(node = area_id) AS own"))
    )
    counts = area_set_ancestors.groupBy("area_id").agg(
        F.expr("sum(IF(own, vacancies, 0)) AS own_count"),
        F.expr("sum(vacancies) AS total_count"),
    )
    sizes = (
        tree.selectExpr("explode(ancestors) AS area_id")
        .groupBy("area_id")
        .agg(F.count("*").alias("subtree_size"))
    )
    area_stats = (
        areas.select("area_id", "name")
        .join(sizes, "area_id")
        .join(counts, "area_id", "left")
    )
    return area_stats.fillna(0, ["own_count", "total_count"])


def sample_for_review(cleaned: DataFrame, count: int = 20) -> DataFrame:
    """Sample IDs per region deterministically by lowest SHA-256 hash, with weights based on region size."""
    ids = materialize(cleaned.select("region_name", "vacancy_id").distinct())
    populations = ids.groupBy("region_name").agg(F.count("*").alias("population"))
    hashed_ids = ids.selectExpr("*", "sha2(CAST(vacancy_id AS string), 256) AS ticket")
    sampled = top_per_group(hashed_ids, ["region_name"], ["ticket"], count).join(
        populations, "region_name"
    )
    weight_expr = f"population / least(population, {count}) AS weight"
    return sampled.selectExpr("region_name", "vacancy_id", "population", weight_expr)
