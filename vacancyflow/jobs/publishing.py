"""Publishing job that builds data marts from cleaned rows and writes them to a target."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from vacancyflow.jobs.cleaning import cleaned_folder
from vacancyflow.operators.marts import MARTS, Mart, build_marts
from vacancyflow.sinks.marts import MartTarget
from vacancyflow.sources.files import read_cleaned


def publish(
    cleaned_df: DataFrame, target: MartTarget, marts: Sequence[Mart] = MARTS
) -> None:
    """Overwrite each mart's table. All schemas are validated before any table is written.

    Each mart re-evaluates `cleaned_df`, so it should be materialized when publishing several marts.
    """
    with ThreadPoolExecutor(target.tables_at_once) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(cleaned_df.sparkSession)(target.replace),
                name,
                mart_df,
            )
            for name, mart_df in build_marts(cleaned_df, marts).items()
        ]
    for future in futures:
        future.result()


def publish_run(
    spark: SparkSession,
    cleaned_root: str,
    run_date: date,
    target: MartTarget,
    marts: Sequence[Mart] = MARTS,
    file_format: str = "csv",
) -> None:
    """Publish the marts from the table that the cleaning job wrote for `run_date`."""
    publish(
        read_cleaned(spark, cleaned_folder(cleaned_root, run_date), file_format),
        target,
        marts,
    )


def read_mart(spark: SparkSession, target: MartTarget, mart: Mart) -> DataFrame:
    """Read a published mart from the target."""
    return target.read(spark, mart.name, mart.schema)


def reconcile(
    spark: SparkSession, target: MartTarget, marts: Sequence[Mart] = MARTS
) -> DataFrame:
    """Read each published `mart` back from the target and return its `row_count` and the `total` of its measure."""
    summaries = (
        read_mart(spark, target, mart).selectExpr(
            f"'{mart.name}' AS mart",
            "count(*) AS row_count",
            f"coalesce(double(sum({mart.measure})), 0D) AS total",
        )
        for mart in marts
    )
    return reduce(lambda acc, df: acc.union(df), summaries)
