"""Shared training helpers: per-vacancy features, the train/test split, and model and metrics persistence."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyflow.versions import resolve_read_path, replace_folder

log = logging.getLogger(__name__)


def latest_non_null(field: str, alias: str) -> Column:
    """Aggregate `field` to its latest non-null value by `dump_date`, independent of row order."""
    return F.expr(
        f"max(IF({field} IS NULL, NULL, struct(dump_date, {field} AS value))).value AS {alias}"
    )


def assign_split(label_col: str) -> Column:
    """Assign each row to unlabelled, test or train. IDs ending in 0 or 5 are held out, so the split is stable."""
    return F.expr(
        f"CASE WHEN {label_col} IS NULL THEN 'unlabelled' WHEN right(id, 1) IN ('0', '5') THEN 'test' ELSE 'train' END"
    )


def prefix_tokens(prefix: str, tokens: Column) -> Column:
    """Prefix each token to identify its source field."""
    return F.transform(tokens, lambda token: F.concat(F.lit(f"{prefix}:"), token))


def report_metrics(metrics: DataFrame, path: str) -> None:
    """Write one row of test metrics as JSON and log it."""
    replace_folder(metrics.sparkSession, path, metrics.write.json)
    saved_metrics = metrics.sparkSession.read.schema(metrics.schema).json(path).first()
    log.info("test metrics in %s: %s", path, saved_metrics.asDict())


def save_model(model: PipelineModel, base_dir: str) -> None:
    """Save the model under `base_dir`, replacing any existing one."""
    replace_folder(SparkSession.active(), f"{base_dir}/model", model.save)


def load_model(base_dir: str) -> PipelineModel:
    """Load the model that `save_model` wrote under `base_dir`."""
    return PipelineModel.load(
        resolve_read_path(SparkSession.active(), f"{base_dir}/model")
    )
