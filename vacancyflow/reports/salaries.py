"""Salary levels, distributions and trends. `cleaned` is the cleaned table; duplicate rows count individually."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancyflow.functions.money import (
    BASE_CURRENCY,
    SALARY_TOLERANCE,
    is_positive_finite,
    to_base_currency,
)
from vacancyflow.functions.text import all_non_empty, normalized_title
from vacancyflow.functions.times import local_date
from vacancyflow.operators.cleaning import get_valid_records, filter_valid_salaries
from vacancyflow.operators.ranks import (
    amount_band,
    exact_quantiles,
    rank_amounts,
    add_running_totals,
)
from vacancyflow.operators.rates import attach_rate_as_of
from vacancyflow.operators.skew import join_lookup
from vacancyflow.storage import materialize

# The lower bounds, in years, of the job board's four experience levels.
EXPERIENCE_LEVELS = ("0", "1", "3", "6")
# The standard rate of Russian personal income tax.
INCOME_TAX_RATE = 0.13
# Above this offer count, a (title, region) group, or an employer within it, is split across tasks.
SKEW_THRESHOLD_OFFERS = 5_000
# Each offer explodes into four rows after the shuffle, which Spark cannot account for when sizing partitions.
_OFFERS_PER_TASK = 10_000


def convert_at_publication_rate(
    raw: DataFrame, fixed_rates: DataFrame, dated_rates: DataFrame
) -> DataFrame:
    """Return each cleaned salary alongside its value at the exchange rate as of its UTC publication date."""
    rows = get_valid_records(raw, fixed_rates).select(
        "vacancy_id",
        "publish_date",
        "currency",
        "average_salary",
        "amount",
        "published_ts",
    )
    return attach_rate_as_of(rows, dated_rates, local_date("published_ts")).select(
        "vacancy_id",
        "publish_date",
        "currency",
        "average_salary",
        "rate_date",
        "rate",
        to_base_currency(F.col("amount"), F.col("rate")).alias("dated_salary"),
    )


def net_salary_mart(
    raw: DataFrame, rates: DataFrame, tax_rate: float = INCOME_TAX_RATE
) -> DataFrame:
    """Build the salary mart net of income tax. The published mart mixes gross and net amounts.

    Amounts with a null `gross` flag are left unchanged and counted in `unmarked_rows`.
    """
    rows = get_valid_records(raw, rates, keep=["salary.gross"])
    return rows.groupBy("vacancy_name", "region_name").agg(
        F.expr("count(*) AS demand_count"),
        F.expr("count_if(gross) AS gross_rows"),
        F.expr("count_if(gross IS NULL) AS unmarked_rows"),
        F.expr("avg(average_salary) AS average_salary"),
        F.expr(
            f"avg(average_salary * IF(gross, 1 - {tax_rate}D, 1)) AS take_home_salary"
        ),
    )


def percentiles(cleaned: DataFrame) -> DataFrame:
    """Compute the exact 10th, 50th and 90th salary percentiles per region and experience level."""
    quantiles = {"p10": 0.1, "median": 0.5, "p90": 0.9}
    return exact_quantiles(
        filter_valid_salaries(cleaned),
        ["region_name", "experience"],
        "average_salary",
        quantiles,
    )


def detect_outliers(
    cleaned: DataFrame, min_rows: int = 8, iqr_factor: float = 1.5
) -> DataFrame:
    """Find salaries outside Tukey's fences per title and experience level, in groups of at least `min_rows` rows."""
    keys = ["vacancy_name", "experience"]
    rows = materialize(
        filter_valid_salaries(cleaned).select("vacancy_id", *keys, "average_salary")
    )
    quartiles = exact_quantiles(rows, keys, "average_salary", {"q1": 0.25, "q3": 0.75})
    with_quartiles = join_lookup(
        rows, quartiles.where(F.col("row_count") >= min_rows).drop("row_count"), keys
    )
    side = f"""CASE WHEN q1 - {iqr_factor}D * (q3 - q1) - average_salary > {SALARY_TOLERANCE} THEN 'low'
                    WHEN average_salary - (q3 + {iqr_factor}D * (q3 - q1)) > {SALARY_TOLERANCE} THEN 'high' END"""
    return with_quartiles.withColumn("side", F.expr(side)).where("side IS NOT NULL")


def market_position(cleaned: DataFrame) -> DataFrame:
    """Compute the percent rank of each salary, rounded to whole roubles, among salaries for the same title."""
    valid_salaries = filter_valid_salaries(cleaned).withColumn(
        "salary", F.round("average_salary")
    )
    rows = materialize(
        valid_salaries.select("vacancy_id", "vacancy_name", "region_name", "salary")
    )
    ranks = rank_amounts(rows, ["vacancy_name"], "salary").selectExpr(
        "vacancy_name",
        "salary",
        "rows_total AS peer_count",
        "rows_before AS lower_count",
    )
    ranked = join_lookup(rows, ranks, ["vacancy_name", "salary"])
    return ranked.selectExpr(
        "*", "lower_count / greatest(peer_count - 1, 1) AS standing"
    )


def cube(cleaned: DataFrame) -> DataFrame:
    """Aggregate demand and salary over a cube of region, experience and employment; null marks a subtotal."""
    dimensions = ["region_name", "experience", "employment"]
    # Pre-aggregate duplicates, because the cube expands each input row into eight.
    vacancies = cleaned.groupBy(*dimensions, "vacancy_id").agg(
        F.count("*").alias("copies"),
        F.sum("average_salary").alias("total"),
        F.min("average_salary").alias("lowest"),
        F.max("average_salary").alias("highest"),
    )
    return vacancies.cube(*dimensions).agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("count(DISTINCT vacancy_id) AS vacancy_count"),
        F.expr("sum(total) / sum(copies) AS average_salary"),
        F.expr("min(lowest) AS min_salary"),
        F.expr("max(highest) AS max_salary"),
    )


def by_experience(cleaned: DataFrame) -> DataFrame:
    """Pivot each title's mean salary by experience level and add the growth ratio from one year to three."""
    level = F.col("experience")
    conditions = {f"salary_{years}": level == years for years in EXPERIENCE_LEVELS}
    conditions["salary_other"] = ~level.isin(*EXPERIENCE_LEVELS)
    means = (
        F.avg(F.when(condition, F.col("average_salary"))).alias(name)
        for name, condition in conditions.items()
    )
    pivoted = cleaned.groupBy("vacancy_name").agg(
        F.count("*").alias("row_count"), *means
    )
    return pivoted.withColumn("growth", F.try_divide("salary_3", "salary_1"))


def histogram(
    cleaned: DataFrame, band_width: int = 25_000, last_band: int = 20
) -> DataFrame:
    """Count rows per experience level and salary band, including empty bands. The last band is open-ended."""
    band = F.expr(
        f"floor(least(average_salary, {band_width * last_band}) / {band_width}) AS band"
    )
    counts = cleaned.where("average_salary >= 0").groupBy("experience", band).count()
    levels = counts.groupBy("experience").agg(
        F.expr("map_from_entries(collect_list((band, count))) AS counts")
    )
    bands = levels.selectExpr(
        "*", f"explode(sequence(0L, {last_band})) AS band"
    ).selectExpr(
        "experience",
        f"band * {band_width} AS band_start",
        "coalesce(counts[band], 0) AS row_count",
    )
    window = Window.partitionBy("experience")
    share = F.sum("row_count").over(window.orderBy("band_start")) / F.sum(
        "row_count"
    ).over(window)
    return bands.withColumn("cumulative_share", share)


def monthly_index(cleaned: DataFrame) -> DataFrame:
    """Compute a chained Laspeyres salary index (base 100) over the cells common to each pair of successive months.

    A cell is a (title, region, experience level) group, so changes in the mix of cells do not affect the index.
    """
    cell_keys = ["vacancy_name", "region_name", "experience"]
    cells = (
        filter_valid_salaries(cleaned)
        .groupBy(*cell_keys, F.expr("make_date(year, month, 1) AS month_start"))
        .agg(F.count("*").alias("size"), F.avg("average_salary").alias("mean"))
    )
    prev = F.lag(F.struct("month_start", "size", "mean")).over(
        Window.partitionBy(*cell_keys).orderBy("month_start")
    )
    month_pairs = (
        cells.withColumn("earlier", prev)
        .groupBy("month_start", F.expr("earlier.month_start AS since"))
        .agg(
            F.expr("sum(size) AS size"),
            F.expr("count(*) AS cells"),
            F.expr(
                "sum(earlier.size * mean) / sum(earlier.size * earlier.mean) AS link"
            ),
        )
    )
    # Only one row per pair of months remains, so the unpartitioned windows below are small.
    previous_month = "max(month_start) OVER (ORDER BY month_start RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    months = (
        month_pairs.selectExpr("*", f"since = {previous_month} AS matched")
        .groupBy("month_start")
        .agg(
            F.expr("sum(size) AS row_count"),
            F.expr("sum(IF(matched, cells, 0)) AS matched_cells"),
            F.expr("coalesce(max(IF(matched, link, NULL)), 1D) AS link"),
        )
    )
    return months.withColumn(
        "salary_index", 100 * F.product("link").over(Window.orderBy("month_start"))
    )


def by_normalized_title(cleaned: DataFrame) -> DataFrame:
    """Build the salary and demand mart by normalized title, using the most frequent spelling as the display name."""
    spellings = cleaned.groupBy("vacancy_name", "region_name").agg(
        F.count("*").alias("copies"), F.sum("average_salary").alias("total")
    )
    return (
        spellings.withColumn("profession", normalized_title("vacancy_name"))
        .groupBy("profession", "region_name")
        .agg(
            F.expr("sum(copies) AS demand_count"),
            F.expr("count(*) AS spelling_count"),
            F.expr("sum(total) / sum(copies) AS average_salary"),
            F.expr("min(struct(-copies, vacancy_name)).vacancy_name AS display_name"),
        )
    )


def _flag_skewed_keys(
    offers: DataFrame, source: DataFrame, keys: list[str], limit: int, flag_col: str
) -> DataFrame:
    """Add `flag_col`: true if more than `limit` rows in `source` share the offer's `keys`, otherwise null."""
    skewed_keys = source.groupBy(keys).count().where(F.col("count") > limit)
    return join_lookup(
        offers, skewed_keys.select(*keys, F.lit(True).alias(flag_col)), keys, "left"
    )


def _explode_range_bounds(offers: DataFrame) -> DataFrame:
    """Explode each offer into one row per salary `bound` and `scope` (its employer id, or '' for the whole market)."""
    scoped = offers.selectExpr("*", "explode(array('', employer_id)) AS scope")
    return scoped.selectExpr(
        "*", "stack(2, salary_from, 1, 0, salary_to, 0, 1) AS (bound, lows, highs)"
    )


def _compute_distributed_ranks(bounds: DataFrame, keys: list[str]) -> DataFrame:
    """For each group and `bound`, count the group's `offers` and those entirely `above` and `below` the bound."""
    counts = materialize(
        bounds.groupBy(*keys, "bound").agg(
            F.sum("lows").alias("lows"), F.sum("highs").alias("highs")
        )
    )
    return add_running_totals(
        counts, keys, "bound", amount_band("bound"), ["lows", "highs"]
    ).selectExpr(
        *keys,
        "bound",
        "lows_total AS offers",
        "lows_total - lows_before - lows AS above",
        "highs_before AS below",
    )


def _fill_missing_ranks(bounds: DataFrame, keys: list[str]) -> DataFrame:
    """Fill null ranks using window functions: `offers`, `above` for upper bounds and `below` for lower bounds."""
    # Sort lower bounds first on ties, so ranges that share only an endpoint count as overlapping.
    window = Window.partitionBy(keys).orderBy("bound", "highs")
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("lows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranks = {
        "offers": total,
        "above": total - F.sum("lows").over(running),
        "below": F.sum("highs").over(running),
    }
    return bounds.withColumns(
        {name: F.coalesce(name, rank) for name, rank in ranks.items()}
    )


def competing_offers(
    raw: DataFrame, crowded_offers: int = SKEW_THRESHOLD_OFFERS
) -> DataFrame:
    """For each rouble offer, count other employers' overlapping, higher and lower offers for its title and region.

    Avoids pairwise comparison by using running totals over the range bounds to count higher and lower offers.
    Counts for the employer's own offers are subtracted from those for the whole market (title and region).

    Offers are partitioned by market and counted within each partition. Markets with more than `crowded_offers`
    offers are salted by employer, and employers above that threshold by offer. Totals for salted groups come from
    a lookup, so the threshold does not affect the result.
    """
    low = F.col("salary.from")
    high = F.col("salary.to")
    is_valid_range = (
        (F.col("salary.currency") == BASE_CURRENCY)
        & (low > 0)
        & (low <= high)
        & is_positive_finite(high)
    )
    rows = raw.where(
        all_non_empty("id", "employer.id", "name", "area.name") & is_valid_range
    )
    offer_cols = [
        "id",
        "employer_id",
        "vacancy_name",
        "region_name",
        "salary_from",
        "salary_to",
    ]
    offers = materialize(
        rows.select("id", "employer.id", "name", "area.name", low, high)
        .toDF(*offer_cols)
        .distinct()
    )

    keys = ["vacancy_name", "region_name"]
    flagged = _flag_skewed_keys(offers, offers, keys, crowded_offers, "big_market")
    flagged = _flag_skewed_keys(
        flagged,
        flagged.where("big_market"),
        [*keys, "employer_id"],
        crowded_offers,
        "big_employer",
    )
    skewed_bounds = _explode_range_bounds(flagged.where("big_market")).where(
        "scope = '' OR big_employer"
    )
    ranks = _compute_distributed_ranks(skewed_bounds, [*keys, "scope"])

    salt = F.when(F.col("big_employer"), F.hash(*offer_cols)).when(
        F.col("big_market"), F.hash("employer_id")
    )
    num_partitions = max(
        raw.sparkSession.sparkContext.defaultParallelism,
        offers.count() // _OFFERS_PER_TASK,
    )
    salted = flagged.select(*offer_cols, salt.alias("part")).repartition(
        num_partitions, *keys, "part"
    )
    partially_ranked = join_lookup(
        _explode_range_bounds(salted), ranks, [*keys, "scope", "bound"], "left"
    )
    ranked = _fill_missing_ranks(partially_ranked, [*keys, "part", "scope"])

    sign = F.expr("IF(scope = '', 1, -1)")
    offer_window = Window.partitionBy(*offer_cols, "part")
    terms = {
        "rivals": "lows * offers",
        "higher": "highs * above",
        "lower": "lows * below",
    }
    summed = ranked.withColumns(
        {
            name: F.sum(sign * F.expr(term)).over(offer_window)
            for name, term in terms.items()
        }
    )
    competitor_counts = summed.where("scope = '' AND lows = 1")
    return competitor_counts.selectExpr(
        *offer_cols, "rivals - higher - lower AS overlapping", "higher", "lower"
    )
