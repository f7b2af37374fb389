"""Predict missing professional roles with naive Bayes on title and snippet tokens.

The model trains in a single aggregation and is robust to roles mislabelled by employers.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyflow.functions.text import split_words
from vacancyflow.models.training import (
    latest_non_null,
    prefix_tokens,
    report_metrics,
    save_model,
    assign_split,
)
from vacancyflow.operators.sightings import drop_missing_ids
from vacancyflow.storage import materialize

FEATURE_COUNT = 2**15
SMOOTHING = 0.03


def build_role_examples(raw: DataFrame) -> DataFrame:
    """Build one example per `id` with its `split`, text `tokens` and minimum primary role ID as `actual_role`."""
    vacancies = (
        drop_missing_ids(raw)
        .groupBy("id")
        .agg(
            F.expr("min(get(professional_roles, 0).id) AS actual_role"),
            latest_non_null("name", "title"),
            latest_non_null("snippet.requirement", "requirement"),
            latest_non_null("snippet.responsibility", "responsibility"),
        )
    )
    title_tokens = prefix_tokens("title", split_words("title"))
    snippet_tokens = F.array_distinct(
        split_words(F.concat_ws(" ", "requirement", "responsibility"))
    )
    # Count title tokens twice: they are more predictive, and snippet boilerplate would otherwise outweigh them.
    tokens = F.concat(title_tokens, title_tokens, snippet_tokens).alias("tokens")
    return vacancies.select(
        "id", assign_split("actual_role").alias("split"), "actual_role", tokens
    )


def score(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Return (`id`, `split`, `actual_role`, `predicted_role`) for the output of `build_role_examples`."""
    null_role = F.lit(None).cast("string")
    predictions = (
        examples.withColumn("predicted_role", null_role)
        if model is None
        else model.transform(examples)
    )
    return predictions.select("id", "split", "actual_role", "predicted_role")


def train_and_score(raw: DataFrame, output_dir: str) -> DataFrame:
    """Fit on the train split, save the model and test metrics to `output_dir`, and score every vacancy.

    The error is the misclassification rate; the baseline always predicts the most frequent role in the train split.
    """
    examples = materialize(build_role_examples(raw))
    train = examples.where("split = 'train'")
    role_indexer = StringIndexer(
        inputCol="actual_role", outputCol="label", stringOrderType="frequencyDesc"
    ).fit(train)
    labels = role_indexer.labels
    if not labels:
        return score(None, examples)
    encoder = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=FEATURE_COUNT
    )
    classifier = NaiveBayes(smoothing=SMOOTHING).fit(
        encoder.transform(role_indexer.transform(train))
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_role", labels=labels
    )
    model = PipelineModel([encoder, classifier, decoder])
    save_model(model, output_dir)
    actual = F.col("actual_role")
    metrics = score(model, examples.where("split = 'test'")).agg(
        F.count("*").alias("test_ids"),
        F.avg((actual != F.col("predicted_role")).cast("int")).alias("error"),
        F.avg((actual != labels[0]).cast("int")).alias("baseline_error"),
    )
    report_metrics(metrics, f"{output_dir}/metrics")
    return score(model, examples)
