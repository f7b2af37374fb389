"""Queries backed by probabilistic sketches and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from vacancyflow.jobs.incremental import ActiveEmployers
from vacancyflow.models import effects, forecast, professions, roles, salary, similar
from vacancyflow.plans import inputs
from vacancyflow.reports import sketches
from vacancyflow.storage import fresh_folder


def approx_distinct_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vacancy and employer counts per region and month, with totals."""
    return sketches.distinct_counts(inputs.read_raw_vacancies(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of each title's salaries."""
    return sketches.salary_quantiles(inputs.cleaned(spark, data_dir))


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent titles, employers and regions in the raw feed, with estimated row counts."""
    return sketches.find_heavy_hitters(inputs.read_raw_vacancies(spark, data_dir))


def approx_active_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per region and day, then estimate distinct employers over a trailing 30-day window."""
    employers = ActiveEmployers(spark, fresh_folder(spark, "employer_summaries"))
    employers.add(inputs.read_raw_vacancies(spark, data_dir))
    return employers.estimates()


def predict_missing_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on vacancies with a disclosed salary and predict a salary for every vacancy."""
    model_dir = fresh_folder(spark, "salary_model")
    return salary.train_and_score(
        inputs.read_raw_vacancies(spark, data_dir),
        inputs.rates(spark, data_dir),
        model_dir,
    )


def classify_professional_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on titles and snippets and predict a professional role for every vacancy."""
    return roles.train_and_score(
        inputs.read_raw_vacancies(spark, data_dir), fresh_folder(spark, "role_model")
    )


def forecast_regional_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each region's daily new-vacancy forecast on the last week, training on the preceding weeks."""
    return forecast.backtest(
        inputs.read_raw_vacancies(spark, data_dir),
        fresh_folder(spark, "forecast_metrics"),
    )


def skill_salary_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each skill's salary premium, controlling for the other skills."""
    return effects.fit_skill_premiums(
        inputs.read_raw_vacancies(spark, data_dir), inputs.rates(spark, data_dir)
    )


def title_region_pay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of region on salary, controlling for title."""
    return effects.fit_title_and_region_effects(inputs.cleaned(spark, data_dir))


def cluster_professions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles into professions across spelling variants, seniority levels and both languages."""
    return professions.cluster_titles(inputs.read_raw_vacancies(spark, data_dir))


def similar_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vacancy, find the five most similar vacancies from other employers."""
    return similar.recommend_vacancies(
        inputs.read_raw_vacancies(spark, data_dir), inputs.rates(spark, data_dir)
    )


def salary_by_profession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the salary and demand mart by profession cluster instead of exact title."""
    title_clusters = professions.cluster_titles(
        inputs.read_raw_vacancies(spark, data_dir)
    )
    return professions.build_profession_mart(
        inputs.cleaned(spark, data_dir), title_clusters
    )
