"""Atomic overwrite of database tables, so readers see either all old rows or all new rows.

Spark tasks commit independently, so they write to a staging table. A single transaction then moves the rows to the
target table inside the database, without passing them through the driver.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vacancyflow.storage import materialize

log = logging.getLogger(__name__)


class Connection:
    """A JDBC connection on the Spark driver, for statements that Spark's writer does not support."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str]):
        java_properties = spark._jvm.java.util.Properties()
        java_properties.putAll(properties)
        self._connection = spark._jvm.java.sql.DriverManager.getConnection(
            url, java_properties
        )
        self._connection.setAutoCommit(False)
        self._statement = self._connection.createStatement()

    def quoted(self, column: str) -> str:
        """Quote and escape a column name as a SQL identifier."""
        quote = self._connection.getMetaData().getIdentifierQuoteString()
        return quote + column.replace(quote, quote * 2) + quote

    def columns_of(self, table: str) -> set[str] | None:
        """Return the table's column names, or None if the table is missing or unreadable."""
        try:
            metadata = self._statement.executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            return {
                metadata.getColumnName(index + 1)
                for index in range(metadata.getColumnCount())
            }
        except Py4JJavaError:
            return None
        finally:
            self._connection.rollback()

    def transact(self, *statements: str) -> None:
        """Execute the statements in a single transaction, rolling back on failure."""
        try:
            for statement in statements:
                self._statement.executeUpdate(statement)
            self._connection.commit()
        except BaseException:
            self._connection.rollback()
            raise

    def close(self) -> None:
        """Close the connection."""
        self._connection.close()


@dataclass(frozen=True)
class JdbcTarget:
    """A database target with one table per mart. `properties` holds the credentials and Spark JDBC options."""

    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    attempts: int = 2
    tables_at_once: int = 1

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator[Connection]:
        """Yield a connection and close it on exit. Spark loads the JDBC driver on its first read or write."""
        connection = Connection(spark, self.url, self.properties)
        try:
            yield connection
        finally:
            connection.close()

    def replace(self, table: str, mart_df: DataFrame) -> None:
        """Overwrite the table with `mart_df`. A failure at any point leaves the existing rows intact.

        If the columns are unchanged, the table keeps its types, grants, indexes and views. Otherwise it is dropped
        and recreated, which is atomic on databases with transactional DDL, such as PostgreSQL.
        """
        spark = mart_df.sparkSession
        mart_df = materialize(mart_df)
        schema, dot, _ = table.rpartition(".")
        staging = f"{schema}{dot}staged_{uuid.uuid4().hex[:20]}"
        mart_df.limit(0).write.jdbc(self.url, staging, properties=self.properties)
        try:
            self._fill(staging, mart_df)
            with self.connect(spark) as conn:
                existing_columns = conn.columns_of(table)
                columns = ", ".join(map(conn.quoted, mart_df.columns))
                if existing_columns is None:
                    mart_df.limit(0).write.jdbc(
                        self.url, table, properties=self.properties
                    )
                if existing_columns in (None, set(mart_df.columns)):
                    reset_sql = [f"DELETE FROM {table}"]
                else:
                    reset_sql = [
                        f"DROP TABLE {table}",
                        f"CREATE TABLE {table} AS SELECT * FROM {staging} WITH NO DATA",
                    ]
                conn.transact(
                    *reset_sql,
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}",
                )
        finally:
            self._drop(spark, staging)

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read the table with the given schema."""
        return spark.read.jdbc(
            self.url, table, properties={"fetchsize": "10000", **self.properties}
        ).to(schema)

    def _fill(self, staging: str, mart_df: DataFrame) -> None:
        """Load the staging table and verify its row count, since a task retried after committing inserts duplicates."""
        expected_count = mart_df.count()
        options = {
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self.properties,
        }
        for attempt in range(self.attempts):
            mart_df.write.jdbc(
                self.url,
                staging,
                mode="overwrite" if attempt else "append",
                properties=options,
            )
            actual_count = self._count(mart_df.sparkSession, staging)
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{staging} holds {actual_count} rows instead of {expected_count}"
        )

    def _count(self, spark: SparkSession, table: str) -> int:
        count_query = f"(SELECT COUNT(*) AS stored_rows FROM {table}) counted"
        return spark.read.jdbc(
            self.url, count_query, properties=self.properties
        ).first()[0]

    def _drop(self, spark: SparkSession, staging: str) -> None:
        """Drop the staging table. Errors are only logged, so cleanup cannot fail a publish or mask its error."""
        try:
            with self.connect(spark) as conn:
                conn.transact(f"DROP TABLE {staging}")
        except Py4JJavaError:
            log.exception("the staging table %s could not be dropped", staging)
