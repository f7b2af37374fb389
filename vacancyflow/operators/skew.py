"""Join and scan helpers that keep partitions balanced under data skew."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from vacancyflow.storage import materialize

BROADCAST_BYTES_SETTING = "spark.vacancyflow.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core for expensive parsing. Inputs with enough partitions are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key and size statistics for skew-aware joins."""

    table: DataFrame
    row_count: int
    byte_count: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Materialize the table and compute its size statistics."""
        return cls.stored(materialize(table))

    @classmethod
    def stored(cls, table: DataFrame) -> "Lookup":
        """Compute size statistics for an already materialized table."""
        variable_width_cols = [
            field.name
            for field in table.schema
            if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
        ]
        width_exprs = [
            f"coalesce(octet_length(CAST(`{name}` AS string)), 0)"
            for name in variable_width_cols
        ]
        row_bytes_sql = " + ".join([str(8 * len(table.columns)), *width_exprs])
        return cls(
            table,
            *table.selectExpr("count(*)", f"coalesce(sum({row_bytes_sql}), 0)").first(),
        )

    def renamed(self, *columns: str) -> "Lookup":
        """Return a lookup over the same data with renamed columns."""
        return Lookup(self.table.toDF(*columns), self.row_count, self.byte_count)

    def narrowed(self, *columns: str) -> "Lookup":
        """Select a subset of columns, keeping the size estimate of the full table."""
        return Lookup(self.table.select(*columns), self.row_count, self.byte_count)

    def _budget(self) -> int:
        return int(
            self.table.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        return self.byte_count <= self._budget()

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        table = F.broadcast(self.table) if self.is_small else self.table
        return df.join(table, self.table.columns, how).select(df.columns)

    def matching(self, df: DataFrame) -> DataFrame:
        """Semi-join `df` to the lookup on all lookup columns. For wide rows with a hot key, use `attach_to`."""
        return self._filter(df, "left_semi")

    def excluding(self, df: DataFrame) -> DataFrame:
        """Anti-join `df` to the lookup on all lookup columns."""
        return self._filter(df, "left_anti") if self.row_count else df

    def attach_to(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        how: Literal["inner", "left"] = "inner",
    ) -> DataFrame:
        """Add the lookup's non-key columns to `df` using a null-safe join.

        A lookup within the broadcast threshold is broadcast in full. Otherwise only the hot keys that fit within
        the threshold are broadcast, and the remaining rows use a shuffle join. This reads `df` several times, so it
        should be a plain scan or be materialized.
        """
        broadcast_threshold = self._budget()
        aliases = {key: f"_lookup_{key}" for key in join_keys}
        table = self.table.withColumnsRenamed(aliases)
        join_condition = reduce(
            and_,
            (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()),
        )
        if self.is_small:
            return df.join(F.broadcast(table), join_condition, how).drop(
                *aliases.values()
            )

        # Fewer than `max_hot_keys` keys can each hold more than 1/max_hot_keys of the rows.
        max_hot_keys = max(1, broadcast_threshold * self.row_count // self.byte_count)
        key_counts = df.groupBy(*join_keys).agg(F.count("*").alias("_rows"))
        total_rows = key_counts.agg(F.sum("_rows")).scalar()
        hot_keys = materialize(
            key_counts.where(F.col("_rows") > total_rows / max_hot_keys).drop("_rows")
        )
        if hot_keys.isEmpty():
            return df.join(table, join_condition, how).drop(*aliases.values())
        hot_table = (
            hot_keys.join(table, join_condition, how)
            .drop(*aliases.values())
            .withColumnsRenamed(aliases)
        )
        hot_rows = df.join(F.broadcast(hot_table), join_condition)
        other_rows = df.join(
            F.broadcast(hot_keys.withColumnsRenamed(aliases)),
            join_condition,
            "left_anti",
        )
        return hot_rows.unionByName(other_rows.join(table, join_condition, how)).drop(
            *aliases.values()
        )


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join a lookup table with one row per key to a potentially skewed DataFrame; see `Lookup`."""
    return Lookup.of(table).attach_to(df, join_keys, how)
