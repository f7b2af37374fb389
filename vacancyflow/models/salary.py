"""Predict missing salaries with a robust ridge regression of log salary on text and categorical features."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyflow.functions.money import is_positive_finite
from vacancyflow.functions.text import split_words
from vacancyflow.models.training import (
    latest_non_null,
    prefix_tokens,
    report_metrics,
    save_model,
    assign_split,
)
from vacancyflow.operators.cleaning import normalize_salary
from vacancyflow.operators.sightings import drop_missing_ids
from vacancyflow.storage import materialize

# Size of the hashed feature space. The coefficients are fitted across the executors with L-BFGS.
FEATURE_COUNT = 2**18
# L2 penalty on the sum of squared errors; it halves the effect of a feature seen in only a few rows.
RIDGE_PENALTY = 2.0
# Cauchy loss scale: a row with this log-salary residual gets half weight. Hourly, yearly and unconverted
# amounts have residuals ten times as large, so they stay in the training data but barely affect the fit.
ROBUST_SCALE = 0.4
_REWEIGHTINGS, _SOLVER_STEPS = 2, 30

_CATEGORICAL_FIELDS = {
    "place": "area.id",
    "account": "employer.id",
    "level": "experience_label",
    "terms": "employment",
    "role": "get(professional_roles, 0).id",
    "month": "left(published_at, 7)",
}


def build_salary_examples(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Build one example per `id` with its `split`, maximum valid `actual_salary` and feature `tokens`.

    The tokens use no salary fields, to avoid target leakage.
    """
    passthrough_cols = [
        "dump_date",
        "area",
        "employer",
        "professional_roles",
        "snippet.requirement",
    ]
    salary = F.col("average_salary")
    vacancies = (
        normalize_salary(drop_missing_ids(raw), rates, passthrough_cols)
        .groupBy("id")
        .agg(
            F.max(F.when(is_positive_finite(salary), salary)).alias("actual_salary"),
            latest_non_null("name", "title"),
            latest_non_null("requirement", "requirement"),
            *(
                latest_non_null(field, name)
                for name, field in _CATEGORICAL_FIELDS.items()
            ),
        )
    )
    categories = F.expr(
        "array({})".format(
            ", ".join(
                f"concat_ws(':', '{name}', {name})" for name in _CATEGORICAL_FIELDS
            )
        )
    )
    tokens = F.concat(
        categories,
        prefix_tokens("title", split_words("title")),
        prefix_tokens("needs", split_words("requirement")),
    )
    return vacancies.select(
        "id",
        assign_split("actual_salary").alias("split"),
        "actual_salary",
        F.array_distinct(tokens).alias("tokens"),
    )


def _log_median(train: DataFrame) -> float | None:
    # Rounding keeps the cardinality low, so the exact median needs little memory.
    return train.selectExpr("median(round(ln(actual_salary), 3))").first()[0]


def _fit_irls(train: DataFrame, log_median: float, feature_count: int) -> PipelineModel:
    """Fit by iteratively reweighted least squares (IRLS), starting from the residuals against the median."""
    encoder = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=feature_count, binary=True
    )
    labelled = materialize(
        encoder.transform(train).select(
            "features", F.ln("actual_salary").alias("label")
        )
    )
    regression = LinearRegression(
        solver="l-bfgs",
        standardization=False,
        maxIter=_SOLVER_STEPS,
        weightCol="weight",
    )
    # Start with a wider scale: the median ignores the features, so even inliers have larger residuals than under a fit.
    predictions = labelled.withColumn("prediction", F.lit(log_median))
    scale = 2 * ROBUST_SCALE
    for _ in range(_REWEIGHTINGS):
        weight = F.expr(f"1 / (1 + pow((label - prediction) / {scale}, 2)) AS weight")
        weighted = predictions.select("features", "label", weight)
        # Spark multiplies its penalty by the total weight and divides it by the labels' standard deviation.
        total_weight, label_stddev = weighted.selectExpr(
            "sum(weight)", "stddev_pop(label)"
        ).first()
        model = regression.setRegParam(RIDGE_PENALTY * label_stddev / total_weight).fit(
            weighted
        )
        predictions = model.transform(labelled)
        scale = ROBUST_SCALE
    return PipelineModel([encoder, model])


def score(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Return (`id`, `split`, `actual_salary`, `predicted_salary`) for the output of `build_salary_examples`."""
    if model is None:
        predictions = examples.withColumn(
            "predicted_salary", F.lit(None).cast("double")
        )
    else:
        clipped_salary = F.expr("exp(greatest(least(prediction, 700), -700))")
        predictions = model.transform(examples).withColumn(
            "predicted_salary", clipped_salary
        )
    return predictions.select("id", "split", "actual_salary", "predicted_salary")


def train_and_score(
    raw: DataFrame,
    rates: DataFrame,
    output_dir: str,
    feature_count: int = FEATURE_COUNT,
) -> DataFrame:
    """Fit on the train split, save the model and test metrics to `output_dir`, and score every vacancy.

    The error is the median absolute log ratio; the baseline always predicts the median of the train split.
    """
    examples = materialize(build_salary_examples(raw, rates))
    train = examples.where("split = 'train'")
    log_median = _log_median(train)
    if log_median is None:
        return score(None, examples)
    model = _fit_irls(train, log_median, feature_count)
    save_model(model, output_dir)
    metrics = score(model, examples.where("split = 'test'")).selectExpr(
        "count(*) AS test_ids",
        "percentile_approx(abs(ln(predicted_salary) - ln(actual_salary)), 0.5) AS error",
        f"percentile_approx(abs({log_median}D - ln(actual_salary)), 0.5) AS baseline_error",
    )
    report_metrics(metrics, f"{output_dir}/metrics")
    return score(model, examples)
