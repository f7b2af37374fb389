"""Ridge regressions on log salary that estimate the effects of skills, titles and regions."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyflow.functions.text import SKILLS
from vacancyflow.operators.cleaning import normalize_salary, filter_valid_salaries
from vacancyflow.operators.sightings import drop_missing_ids
from vacancyflow.operators.skew import Lookup
from vacancyflow.reports.skills import skill_masks
from vacancyflow.session import defaults
from vacancyflow.storage import Passes, materialize

# The system is diagonally dominant by a margin of 1, so the maximum residual bounds the error of every effect.
EFFECT_TOLERANCE = 2e-4
# Residuals below this fraction of the initial residual are rounding noise.
_NOISE_FLOOR = 1e-14
MAX_ITERATIONS = 1000


def fit_skill_premiums(raw_df: DataFrame, rates: DataFrame) -> DataFrame:
    """Estimate the intercept and each skill's salary multiplier, controlling for the other skills.

    Spark aggregates the vacancies to one row per skill combination, at most 2^16 rows,
    from which the 17 normal equations are built.
    """
    valid_df = filter_valid_salaries(normalize_salary(drop_missing_ids(raw_df), rates))
    log_salaries = valid_df.groupBy("id").agg(F.expr("ln(max(average_salary)) AS y"))
    by_mask = log_salaries.join(skill_masks(raw_df), "id").groupBy("mask")
    sums = by_mask.agg(F.count("*").alias("ids"), F.sum("y").alias("y")).toArrow()
    masks, counts, y = (sums[name].to_numpy() for name in ("mask", "ids", "y"))

    design = np.column_stack(
        [np.ones_like(masks), masks[:, None] >> np.arange(len(SKILLS)) & 1]
    )
    penalty = np.diag([0.0] + [1.0] * len(SKILLS))
    gram = design.T @ (design * counts[:, None]) + penalty
    coefs = np.linalg.solve(gram, design.T @ y) if len(masks) else np.zeros(len(gram))
    terms = pa.table(
        {
            "term": ["intercept", *SKILLS],
            "vacancy_count": design.T @ counts,
            "factor": np.exp(coefs),
        }
    )
    return raw_df.sparkSession.createDataFrame(
        terms if len(masks) else terms.slice(0, 0)
    )


def _cells(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate to one cell per title and region, with the row count `n`, the sum of centred log salaries `y`,
    and `title_weight`, the title's total row count plus the ridge penalty.
    """
    salaries = filter_valid_salaries(cleaned_df).selectExpr(
        "vacancy_name AS title", "region_name AS region", "average_salary"
    )
    sums = salaries.groupBy("title", "region").agg(
        F.count("*").alias("n"), F.expr("sum(ln(average_salary)) AS y")
    )
    # A checkpoint only preserves its partitioning and sort order by title when adaptive execution is disabled.
    with defaults(cleaned_df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        cells = materialize(
            sums.selectExpr("*", "1 + sum(n) OVER (PARTITION BY title) AS title_weight")
        )
    mean = cells.selectExpr("coalesce(sum(y) / sum(n), 0)").first()[0]
    return cells.withColumn("y", F.col("y") - F.col("n") * mean)


def _title_residual_sql(value_expr: str) -> str:
    """Build the SQL for the residual of a per-cell value after subtracting its title's ridge effect."""
    return (
        f"{value_expr} - n * sum({value_expr}) OVER (PARTITION BY title) / title_weight"
    )


def _solve_region_effects(cells: DataFrame) -> Lookup:
    """Return (`region`, `row_count`, `x`), where x solves the normal equations with the title effects eliminated.

    Uses the Chronopoulos-Gear conjugate gradient method, which needs one pass over the cells and one
    reduction per iteration. For each region, `d` is the matrix diagonal, `r` the residual and `p` the search
    direction; `w` and `s` are the matrix-vector products with r / d and p, respectively.
    """
    by_region = cells.selectExpr("*", f"{_title_residual_sql('y')} AS rest").groupBy(
        "region"
    )
    initial_state = by_region.agg(
        F.expr("sum(n) AS row_count"),
        F.expr("1 + sum(n - n * n / title_weight) AS d"),
        F.expr("sum(rest) AS r"),
    )
    regions = Lookup.of(initial_state.selectExpr("*", "0D AS x", "0D AS p", "0D AS s"))
    passes = Passes("effects")
    tolerance = None
    alpha = 1.0
    prev_gamma = math.inf
    for _ in range(MAX_ITERATIONS):
        terms = regions.attach_to(cells, ["region"]).selectExpr(
            "region", f"{_title_residual_sql('n * r / d')} AS part"
        )
        matvec_df = regions.table.join(
            terms.groupBy("region").agg(F.sum("part").alias("part")), "region"
        )
        state = passes.store(matvec_df.selectExpr("*", "r / d + part AS w"))
        stats = state.selectExpr(
            "coalesce(max(abs(r)), 0)", "sum(r * r / d)", "sum(w * r / d)"
        )
        residual, gamma, delta = stats.first()
        tolerance = tolerance or max(EFFECT_TOLERANCE, _NOISE_FLOOR * residual)
        if residual <= tolerance:
            return replace(regions, table=state.select("region", "row_count", "x"))
        beta = gamma / prev_gamma
        alpha = gamma / (delta - beta * gamma / alpha)
        prev_gamma = gamma
        direction_df = state.withColumns(
            {"p": F.expr(f"r / d + {beta}D * p"), "s": F.expr(f"w + {beta}D * s")}
        )
        next_state = direction_df.withColumns(
            {"r": F.expr(f"r - {alpha}D * s"), "x": F.expr(f"x + {alpha}D * p")}
        )
        regions = replace(regions, table=next_state.drop("part", "w"))
    raise RuntimeError(
        f"the region effects have not converged in {MAX_ITERATIONS} steps"
    )


def fit_title_and_region_effects(cleaned_df: DataFrame) -> DataFrame:
    """Jointly fit a salary multiplier per title and per region, so that each controls for the other.

    Titles and regions both stay in distributed tables; only three scalars are collected per iteration.
    """
    cells = _cells(cleaned_df)
    regions = _solve_region_effects(cells)
    titles = (
        regions.attach_to(cells, ["region"])
        .groupBy("title")
        .agg(
            F.expr("sum(n) AS row_count"), F.expr("sum(y - n * x) / (sum(n) + 1) AS x")
        )
    )
    title_factors = titles.selectExpr(
        "'title' AS kind", "title AS label", "row_count", "exp(x) AS factor"
    )
    return title_factors.union(
        regions.table.selectExpr("'region'", "region", "row_count", "exp(x)")
    )
