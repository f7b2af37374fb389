"""Daily pipeline: extract dumps from search responses, land and clean them, and publish the salary mart."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from vacancyflow import schemas
from vacancyflow.functions.times import on_days
from vacancyflow.jobs.ingestion import extract_dumps
from vacancyflow.jobs.publishing import publish
from vacancyflow.operators.cleaning import clean_records
from vacancyflow.operators.marts import SALARY, aggregate_salary_and_demand
from vacancyflow.session import defaults
from vacancyflow.sinks.files import land_raw, write_cleaned_days
from vacancyflow.sinks.marts import MartTarget
from vacancyflow.sources.files import (
    read_cleaned,
    read_dumps,
    read_landed,
    list_partition_dates,
)
from vacancyflow.sources.tables import empty_table

log = logging.getLogger(__name__)

RUN_DATE_COLUMN = "run_date"

# Above 32 directories, Spark runs partition discovery as a job with one task each, adding overhead to every stage.
# The driver has just renamed the date partitions one by one, so it can also afford to list them, up to this limit.
_DRIVER_SIDE_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024"
}


@dataclass(frozen=True)
class DailyFolders:
    """Output paths of the pipeline stages, each partitioned by date."""

    dumps: str
    landing: str
    cleaned: str
    failed_searches: str

    @classmethod
    def under(cls, root: str) -> "DailyFolders":
        """Return the default directory layout under `root`."""
        return cls(
            f"{root}/dumps",
            f"{root}/landing",
            f"{root}/cleaned",
            f"{root}/failed_searches",
        )


def _run_stage(name: str, stage: Callable[[], None]) -> None:
    """Run a stage, retrying once on failure. Stages are idempotent: they overwrite or skip existing output."""
    try:
        stage()
    except (PySparkException, Py4JError, OSError):
        log.exception("the %s stage failed and is tried once more", name)
        stage()


def run_daily_pipeline(
    pages: DataFrame,
    rates: DataFrame,
    folders: DailyFolders,
    target: MartTarget,
    run_dates: Collection[date] | None = None,
) -> DataFrame:
    """Run the pipeline for `run_dates` (all dates by default) and return the salary and demand mart per date.

    Each stage processes all dates together as one Spark job. Dates without a dump are skipped after extraction.
    The published table reflects the latest dump date, so backfills leave it unchanged. A dump changed by
    late-arriving responses lands as a new version, so a rerun gives the same result as a fresh run.
    """
    spark = pages.sparkSession
    _run_stage(
        "extraction",
        lambda: extract_dumps(pages, folders.dumps, folders.failed_searches, run_dates),
    )

    dump_dates = list_partition_dates(spark, folders.dumps, RUN_DATE_COLUMN)
    dates = dump_dates if run_dates is None else dump_dates & set(run_dates)
    if not dates:
        log.info("there is no dump for these days")
        return aggregate_salary_and_demand(
            empty_table(
                spark, schemas.prepend_date_column(schemas.CLEANED, RUN_DATE_COLUMN)
            ),
            per=[RUN_DATE_COLUMN],
        )

    def land() -> None:
        land_raw(
            read_dumps(spark, folders.dumps, RUN_DATE_COLUMN, dates),
            folders.landing,
            RUN_DATE_COLUMN,
        )

    def clean() -> None:
        records = read_landed(spark, folders.landing, RUN_DATE_COLUMN, dates)
        write_cleaned_days(
            clean_records(records, rates, per=[RUN_DATE_COLUMN]),
            folders.cleaned,
            RUN_DATE_COLUMN,
            dates,
        )

    with defaults(spark, _DRIVER_SIDE_LISTING_CONF):
        _run_stage("landing", land)
        _run_stage("cleaning", clean)
        cleaned = read_cleaned(spark, folders.cleaned, filed_by=RUN_DATE_COLUMN)
    latest_date = max(dump_dates)
    if latest_date in dates:
        _run_stage(
            "publishing",
            lambda: publish(
                cleaned.where(on_days(RUN_DATE_COLUMN, [latest_date])), target, [SALARY]
            ),
        )
    return aggregate_salary_and_demand(
        cleaned.where(on_days(RUN_DATE_COLUMN, dates)), per=[RUN_DATE_COLUMN]
    )
