"""SparkSession helpers with settings tuned for these jobs. The jobs also work with any other session."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "vacancyflow", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the session for a job; master, memory and partition counts come from `spark-submit`."""
    return (
        SparkSession.builder.appName(name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def local_session(
    cores: int | str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, sized for inputs of up to a few gigabytes."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": "8",
        # Use smaller partitions than Spark's default so that small inputs still use all cores.
        "spark.sql.files.openCostInBytes": str(256 * 1024),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # Listing a few hundred local directories is faster on the driver than in a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        # The default manager starts a process for every rename on a local disk.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(settings=local_settings | (settings or {}))


def local_work_dir(spark: SparkSession) -> str:
    """Create a temporary fallback working directory. Raise on a cluster, where executors would not share it."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.mkdtemp(prefix="vacancyflow-")


@contextmanager
def defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
