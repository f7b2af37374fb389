"""Employer reports: market concentration, salary disclosure, pay premiums and linked accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyflow.functions.text import all_non_empty
from vacancyflow.operators.cleaning import filter_valid_salaries
from vacancyflow.operators.graphs import connected_components
from vacancyflow.operators.skew import Lookup, join_lookup
from vacancyflow.storage import materialize


def concentration(raw: DataFrame) -> DataFrame:
    """Return each region's Herfindahl index and largest employer, based on shares of distinct vacancy IDs."""
    valid_rows = raw.where(all_non_empty("id", "employer.id", "area.name"))
    vacancy_counts = (
        valid_rows.selectExpr(
            "area.name AS region_name", "employer.id AS employer_id", "id"
        )
        .groupBy("region_name", "employer_id")
        .agg(F.count_distinct("id").alias("size"))
    )
    return vacancy_counts.groupBy("region_name").agg(
        F.expr("count(*) AS employer_count"),
        F.expr("sum(size) AS vacancy_count"),
        F.expr("sum(pow(size, 2)) / pow(sum(size), 2) AS concentration"),
        F.expr("min(struct(-size, employer_id)).employer_id AS top_employer_id"),
        F.expr("max(size) / sum(size) AS top_share"),
    )


def salary_disclosure(raw: DataFrame) -> DataFrame:
    """Count each employer's vacancies by the most salary bounds they ever disclosed: both, one or none."""
    bound_count_expr = " + ".join(
        f"IF(nanvl(salary.`{bound}`, 0) > 0, 1, 0)" for bound in ("from", "to")
    )
    vacancies = (
        raw.where(all_non_empty("id", "employer.id"))
        .selectExpr("employer.id AS employer_id", "id", f"{bound_count_expr} AS bounds")
        .groupBy("employer_id", "id")
        .agg(F.max("bounds").alias("bounds"))
    )
    return vacancies.groupBy("employer_id").agg(
        F.expr("count(*) AS vacancy_count"),
        F.expr("count_if(bounds = 2) AS both_bounds"),
        F.expr("count_if(bounds = 1) AS one_bound"),
        F.expr("count_if(bounds = 0) AS no_bound"),
        F.expr("count_if(bounds > 0) / count(*) AS disclosed_share"),
    )


def pay_premium(cleaned: DataFrame) -> DataFrame:
    """Compare each employer's salaries with other employers' mean for the same title, region and experience."""
    job_keys = ["vacancy_name", "region_name", "experience"]
    by_employer = filter_valid_salaries(cleaned).groupBy(*job_keys, "employer_name")
    totals = materialize(
        by_employer.agg(
            F.count("*").alias("own_rows"), F.sum("average_salary").alias("own_pay")
        )
    )
    # Subtracting the largest employer total risks catastrophic cancellation, so sum the others separately.
    rank_key = "struct(own_pay, employer_name)"
    top_employers = totals.groupBy(job_keys).agg(
        F.expr(f"max({rank_key}) AS leader"), F.expr("count(*) AS employers")
    )
    with_top_employer = materialize(
        join_lookup(totals, top_employers.where("employers > 1"), job_keys, "left")
    )
    market_totals = (
        with_top_employer.where("employers > 1")
        .groupBy(job_keys)
        .agg(
            F.expr("sum(own_rows) AS all_rows"),
            F.expr(f"sum(IF({rank_key} = leader, 0, own_pay)) AS followers_pay"),
        )
    )
    peer_pay_expr = f"IF({rank_key} = leader, followers_pay, leader.own_pay + (followers_pay - own_pay))"
    benchmark_expr = f"{peer_pay_expr} / (all_rows - own_rows) AS benchmark"
    with_benchmark = join_lookup(
        with_top_employer, market_totals, job_keys, "left"
    ).selectExpr("*", benchmark_expr)
    return with_benchmark.groupBy("employer_name").agg(
        F.expr("sum(own_rows) AS row_count"),
        F.expr("sum(IF(benchmark IS NULL, 0, own_rows)) AS compared_rows"),
        F.expr(
            "try_divide(sum(IF(benchmark IS NULL, 0, own_pay)), sum(own_rows * benchmark)) AS premium"
        ),
    )


def account_groups(raw: DataFrame) -> DataFrame:
    """Assign employer accounts to groups using connected components over shared names.

    Accounts that share a name are linked to the lowest ID among them, so a common name adds one edge per account.
    """
    rows = raw.where(all_non_empty("employer.id")).selectExpr(
        "employer.id AS employer_id", "employer.name AS name", "id"
    )
    name_variants = rows.select("employer_id", "name").distinct()
    normalized_names = materialize(
        name_variants.selectExpr("employer_id", "lower(trim(name)) AS name")
    )
    shared_names = (
        normalized_names.where(all_non_empty("name"))
        .groupBy("name")
        .agg(
            F.min("employer_id").alias("least_id"),
            F.max("employer_id").alias("greatest_id"),
        )
        .where("least_id != greatest_id")
    )
    edges = join_lookup(normalized_names, shared_names, ["name"]).selectExpr(
        "employer_id AS a", "least_id AS b"
    )

    components = connected_components(edges).toDF("employer_id", "component")
    accounts = (
        normalized_names.select("employer_id")
        .distinct()
        .join(components, "employer_id", "left")
    )
    members = Lookup.of(
        accounts.selectExpr(
            "employer_id", "coalesce(component, employer_id) AS component"
        )
    )
    groups = members.table.groupBy("component").agg(
        F.min("employer_id").alias("group_id"), F.count("*").alias("account_count")
    )
    vacancy_counts = (
        members.attach_to(rows.drop("name"), ["employer_id"])
        .groupBy("component")
        .agg(F.expr("count(DISTINCT nullif(id, '')) AS vacancy_count"))
    )
    return join_lookup(
        members.table, groups.join(vacancy_counts, "component"), ["component"]
    ).drop("component")
