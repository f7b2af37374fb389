"""Publishing targets for data marts: a directory of Parquet tables or a JDBC database."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vacancyflow.sinks.files import write_table
from vacancyflow.sinks.jdbc import JdbcTarget
from vacancyflow.versions import resolve_read_path


class MartTarget(Protocol):
    """A target that stores marts by name and supports up to `tables_at_once` concurrent overwrites."""

    tables_at_once: int

    def replace(self, table: str, mart_df: DataFrame) -> None:
        """Overwrite the table with `mart_df`."""

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read the table with the given schema."""


@dataclass(frozen=True)
class FolderTarget:
    """A target with one Parquet directory per mart under `root`. A failed publish keeps the previous version."""

    root: str
    tables_at_once: int = 4

    def replace(self, table: str, mart_df: DataFrame) -> None:
        write_table(mart_df, f"{self.root}/{table}")

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(
            resolve_read_path(spark, f"{self.root}/{table}")
        )


def mart_target(location: str, properties: dict[str, str] | None = None) -> MartTarget:
    """Return a `JdbcTarget` for a `jdbc:` URL, otherwise a `FolderTarget`."""
    return (
        JdbcTarget(location, properties or {})
        if location.startswith("jdbc:")
        else FolderTarget(location)
    )
