"""Reports on search results, covering details that the dumps do not retain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyflow.functions.text import all_non_empty
from vacancyflow.operators.cleaning import derive_cleaned, failed_checks, parse_records
from vacancyflow.operators.paging import PAGE_KEY, SearchLog, explode_page_items
from vacancyflow.operators.ranks import add_running_totals
from vacancyflow.storage import materialize

_PAGES_PER_BAND = 4096


def _parse_id_and_name(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "*", "inline(array(from_json(record, 'id string, name string')))"
    ).drop("record")


def search_hits(log: SearchLog) -> DataFrame:
    """Return one row per item on an accepted page, with its tag and its rank within the search."""
    page_sizes = log.accepted_pages().select("search_id", "page", "item_count")
    band = F.expr(f"page DIV {_PAGES_PER_BAND}")
    offsets = add_running_totals(
        page_sizes, ["search_id"], "page", band, ["item_count"]
    )
    hits = _parse_id_and_name(
        explode_page_items(log.accepted_bodies().join(offsets, PAGE_KEY))
    )
    return hits.selectExpr(
        "search_id",
        "page",
        "position",
        "run_date",
        "tag",
        "item_count_before + position + 1 AS hit_rank",
        "id",
        "name",
    )


def search_completeness(log: SearchLog) -> DataFrame:
    """Return each search's outcome and collected counts alongside its reported total (`found`)."""
    collected = (
        _parse_id_and_name(log.records())
        .groupBy("search_id")
        .agg(
            F.expr("count(*) AS items"), F.expr("count(DISTINCT nullif(id, '')) AS ids")
        )
    )
    return (
        log.searches()
        .join(collected, "search_id", "left")
        .selectExpr(
            "search_id",
            "tag",
            "stop_page AS page_count",
            "coalesce(items, 0) AS item_count",
            "coalesce(ids, 0) AS vacancy_count",
            "found",
            "outcome",
        )
    )


def crawl_coverage(log: SearchLog) -> DataFrame:
    """Report whether any search completed per crawl date and tag, meaning that day's dump fully covers the tag.

    A failed search with a successful retry leaves no gap; `best_pages` is the highest page count of any attempt.
    """
    by_day_and_tag = log.searches().groupBy("run_date", "tag")
    return by_day_and_tag.agg(
        F.expr("count(*) AS search_count"),
        F.expr("count_if(outcome != 'complete') AS failed_count"),
        F.expr("max(stop_page) AS best_pages"),
        F.expr("bool_or(outcome = 'complete') AS covered"),
    )


def tag_demand_and_salary(log: SearchLog, rates: DataFrame) -> DataFrame:
    """Compute hit count, distinct vacancy count and mean salary per tag, cleaning each tag's hits independently."""
    hits = parse_records(log.records().select("tag", "record"))
    records = hits.groupBy(hits.columns).agg(F.count("*").alias("copies"))
    checked = derive_cleaned(records, rates, ["tag", "copies"]).withColumn(
        "kept", F.size(failed_checks()) == 0
    )
    return checked.groupBy("tag").agg(
        F.expr("sum(copies) AS hit_count"),
        F.expr("count(DISTINCT nullif(id, '')) AS vacancy_count"),
        F.expr("count_if(kept) AS cleaned_rows"),
        F.expr("avg(IF(kept, average_salary, NULL)) AS average_salary"),
    )


def tag_overlap(log: SearchLog) -> DataFrame:
    """Compute vacancy counts and Jaccard similarity for each pair of tags that share a vacancy.

    Vacancies are aggregated by tag set, and pairs are generated only within each set. The list of search
    keywords is short, so there are few distinct sets.
    """
    hits = _parse_id_and_name(log.records()).where(all_non_empty("id"))
    vacancies = hits.groupBy("id").agg(F.sort_array(F.collect_set("tag")).alias("tags"))
    tag_sets = materialize(
        vacancies.groupBy("tags").agg(F.count("*").alias("vacancies"))
    )
    exploded = tag_sets.selectExpr(
        "vacancies", "tags", "posexplode(tags) AS (place, tag_a)"
    )
    tag_counts = exploded.groupBy("tag_a").agg(F.sum("vacancies").alias("count_a"))
    pairs = exploded.selectExpr(
        "vacancies", "tag_a", "explode(slice(tags, place + 2, size(tags))) AS tag_b"
    )
    pair_counts = pairs.groupBy("tag_a", "tag_b").agg(
        F.sum("vacancies").alias("shared")
    )
    joined = pair_counts.join(tag_counts, "tag_a").join(
        tag_counts.toDF("tag_b", "count_b"), "tag_b"
    )
    return joined.selectExpr(
        "tag_a",
        "tag_b",
        "count_a",
        "count_b",
        "shared",
        "shared / (count_a + count_b - shared) AS similarity",
    )
