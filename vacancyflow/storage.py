"""Shared working storage and utilities for Hadoop-compatible file systems."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from vacancyflow.session import local_work_dir


class PathOverlapError(ValueError):
    """Raised when a job's output path overlaps its input path."""


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave it unset; see `single_machine_folder`.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or local_work_dir(spark)
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_iteration(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to Parquet and read it back. Use instead of `materialize` for iterative self-joins.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates, so after a dozen iterations
    planning would stall on numbers with millions of digits. A Parquet table is estimated from its file sizes.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Passes:
    """Stores successive intermediate tables like `materialize_iteration`, deleting each once the next is written.

    As a context manager, it also deletes the last one on exit. Only directories that it created are removed.
    """

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._held: tuple[SparkSession, str] | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, which may derive from the previous table. That table must not be read afterwards."""
        spark = df.sparkSession
        path = fresh_folder(df.sparkSession, self._purpose)
        df.write.parquet(path)
        self._release()
        self._held = spark, path
        return spark.read.schema(df.schema).parquet(path)

    def _release(self) -> None:
        if self._held:
            fs, hadoop_path = get_fs_and_path(*self._held)
            fs.delete(hadoop_path, True)
            self._held = None

    def __enter__(self) -> "Passes":
        return self

    def __exit__(self, *_) -> None:
        self._release()


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` matches literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a Hadoop glob."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def has_glob_matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether a Hadoop glob matches anything, without fetching the paths from the JVM."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to `target`, which must not already exist."""
    fs, target_path = get_fs_and_path(spark, target)
    # If the target already existed, Hadoop would move the source inside it.
    is_target_ready = not fs.exists(target_path) and fs.mkdirs(target_path.getParent())
    if not (
        is_target_ready and fs.rename(get_fs_and_path(spark, source)[1], target_path)
    ):
        raise OSError(f"could not move {source} to {target}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise `PathOverlapError` if either path contains the other, since writing would corrupt the input."""
    resolved = (get_fs_and_path(spark, path) for path in (source, target))
    source_prefix, target_prefix = (
        fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        for fs, hadoop_path in resolved
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise PathOverlapError(
            f"the target {target} must lie outside the source {source}"
        )
