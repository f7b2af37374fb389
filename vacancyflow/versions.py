"""Versioned folders with crash-safe overwrites and rollback.

New data is written to a sibling staging folder, then swapped in with two renames: the current folder is archived
under `.replaced`, and the staging folder takes its place. Both share a version ID, so a crash between the renames
can be detected: readers fall back to the archived version, and the next writer completes the swap. Concurrent
writers to the same folder are not supported.

Data written by previous runs is never deleted. Runs that change nothing create no backup, which limits the number
of versions. Versions beyond `RETAINED_VERSIONS_SETTING` are reported as expired, for their owner to remove.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from vacancyflow.storage import exists, glob, escape_glob, get_fs_and_path, rename

log = logging.getLogger(__name__)

RETAINED_VERSIONS_SETTING = "spark.vacancyflow.keptVersions"
DEFAULT_RETAINED_VERSIONS = 3

_VERSION_PATTERN = r"\d{8}T\d+-[0-9a-f]{32}"


class UnknownVersionError(LookupError):
    """Raised when a rollback targets a version that does not exist."""


def _new_version() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"


class VersionedFolder:
    """Manage the folder at `path` and its archived versions."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files, hadoop_path = get_fs_and_path(spark, path)
        self.path = self._files.makeQualified(hadoop_path).toString()
        self._parent, _, self.name = self.path.rpartition("/")

    def _staged(self, version: str) -> str:
        return f"{self._parent}/.staged-{self.name}-{version}"

    def copy_of(self, version: str) -> str:
        """Return the archive path for `version`."""
        return f"{self._parent}/.replaced/{self.name}-{version}"

    def _stamps_after(self, prefix: str) -> list[str]:
        suffixes = (
            path.removeprefix(prefix)
            for path in glob(self._spark, f"{escape_glob(prefix)}*")
        )
        return sorted(
            suffix for suffix in suffixes if re.fullmatch(_VERSION_PATTERN, suffix)
        )

    def versions(self) -> list[str]:
        """List archived version IDs, oldest first. Each starts with the UTC timestamp of the run that replaced it."""
        return self._stamps_after(self.copy_of(""))

    def _interrupted(self) -> str | None:
        """Return the version of an interrupted swap, if any. Old data is archived only after staging completes."""
        if exists(self._spark, self.path):
            return None
        return next(
            (
                version
                for version in self.versions()[-1:]
                if exists(self._spark, self._staged(version))
            ),
            None,
        )

    def readable(self) -> str:
        """Return the path to read from. Does not attempt recovery, since the writer may still be running."""
        version = self._interrupted()
        return self.path if version is None else self.copy_of(version)

    def recover(self) -> None:
        """Complete an interrupted swap, if there is one."""
        if version := self._interrupted():
            log.warning("completing the interrupted replacement of %s", self.path)
            rename(self._spark, self._staged(version), self.path)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a new hidden staging path next to the folder, and clean it up on exit."""
        staging_path = self._staged(_new_version())
        try:
            yield staging_path
        finally:
            # If both the swap and its rollback failed, keep the staged data so the next run can recover.
            if staging_path != self._staged(self._interrupted() or ""):
                self._files.delete(get_fs_and_path(self._spark, staging_path)[1], True)

    def replace(
        self,
        write: Callable[[str], None],
        is_unchanged: Callable[[str, str], bool] | None = None,
    ) -> bool:
        """Call `write` on a staging path and swap it in, unless `is_unchanged` finds it matches the current data.

        Returns whether the data changed. On failure, the existing data is preserved.
        """
        self.recover()
        with self.staging() as staging_path:
            write(staging_path)
            self._files.mkdirs(get_fs_and_path(self._spark, staging_path)[1])
            if not exists(self._spark, self.path):
                rename(self._spark, staging_path, self.path)
                return True
            if is_unchanged and is_unchanged(staging_path, self.path):
                return False
            self._swap(staging_path.removeprefix(self._staged("")))
        if expired_paths := self.expired():
            log.warning(
                "%d copies have expired and can be removed, such as %s",
                len(expired_paths),
                expired_paths[0],
            )
        return True

    def _swap(self, version: str) -> None:
        try:
            rename(self._spark, self.path, self.copy_of(version))
            rename(self._spark, self._staged(version), self.path)
        finally:
            if not exists(self._spark, self.path):
                rename(self._spark, self.copy_of(version), self.path)

    def retire(self) -> None:
        """Archive the folder without replacing it."""
        rename(self._spark, self.path, self.copy_of(_new_version()))

    def roll_back(self, version: str) -> None:
        """Restore an archived version. The current data becomes the latest archived version."""
        self.recover()
        if version not in self.versions():
            raise UnknownVersionError(f"{self.path} has no version {version}")
        if not exists(self._spark, self.path):
            rename(self._spark, self.copy_of(version), self.path)
            return
        swap_version = _new_version()
        rename(self._spark, self.copy_of(version), self._staged(swap_version))
        self._swap(swap_version)

    def expired(self) -> list[str]:
        """List removable paths: versions beyond the retention limit and staging folders orphaned by killed runs."""
        retention = int(
            self._spark.conf.get(
                RETAINED_VERSIONS_SETTING, str(DEFAULT_RETAINED_VERSIONS)
            )
        )
        interrupted_version = self._interrupted()
        versions = self.versions()
        expired_paths = [
            self.copy_of(version)
            for version in versions[: max(0, len(versions) - retention)]
            if version != interrupted_version
        ]
        return expired_paths + [
            self._staged(version)
            for version in self._stamps_after(self._staged(""))
            if version != interrupted_version
        ]


def find_interrupted_swaps(spark: SparkSession, parent: str) -> list[VersionedFolder]:
    """Return the folders directly under `parent` that have an interrupted swap."""
    staging_matches = (
        re.fullmatch(rf"(.*/)\.staged-([^/]+)-{_VERSION_PATTERN}", path)
        for path in glob(spark, f"{parent}/.staged-*")
    )
    folders = (
        VersionedFolder(spark, path)
        for path in sorted({match[1] + match[2] for match in staging_matches if match})
    )
    return [folder for folder in folders if folder.readable() != folder.path]


def replace_folder(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call `write` on a staging path, and replace `path` only after the write completes."""
    VersionedFolder(spark, path).replace(write)


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or the path of its latest archived version while a swap is incomplete."""
    return VersionedFolder(spark, path).readable()
