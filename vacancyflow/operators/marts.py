"""Salary, demand and weekday data marts built from the cleaned table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vacancyflow import schemas
from vacancyflow.functions.times import iso_weekday, local_date, parse_iso_timestamp

MART_KEYS = ("vacancy_name", "region_name")


def aggregate_salary_and_demand(
    cleaned: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean salary and row count by exact title, region and any `per` columns."""
    return cleaned.groupBy(*per, *MART_KEYS).agg(
        F.avg("average_salary").alias("average_salary"),
        F.count("*").alias("demand_count"),
    )


def average_salary_by_city_profession(cleaned: DataFrame) -> DataFrame:
    """Compute the unweighted, unrounded mean salary per title and region."""
    return aggregate_salary_and_demand(cleaned).drop("demand_count")


def demand_by_city_profession(cleaned: DataFrame) -> DataFrame:
    """Count cleaned rows per title and region."""
    return aggregate_salary_and_demand(cleaned).drop("average_salary")


def hiring_activity_by_weekday(cleaned: DataFrame, zone: str = "UTC") -> DataFrame:
    """Count cleaned rows per ISO weekday of publication. The existing `day_of_week` column is not an ISO weekday."""
    weekday = iso_weekday(local_date(parse_iso_timestamp("publish_date"), zone)).alias(
        "weekday"
    )
    return cleaned.groupBy(weekday).agg(F.count("*").alias("vacancy_count"))


def enforce_schema(mart: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, raising `SchemaError` on a missing column or type mismatch."""
    actual_types = dict(mart.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise schemas.SchemaError("; ".join(errors))
    return mart.select(schema.names)


@dataclass(frozen=True)
class Mart:
    """A data mart definition: name, schema (measure column last) and build function."""

    name: str
    schema: StructType
    build: Callable[[DataFrame], DataFrame]

    @property
    def measure(self) -> str:
        """The name of the measure column."""
        return self.schema.names[-1]


SALARY = Mart(
    "average_salary_by_city_profession",
    schemas.SALARY_MART,
    average_salary_by_city_profession,
)
DEMAND = Mart(
    "demand_by_city_profession", schemas.DEMAND_MART, demand_by_city_profession
)
WEEKDAY = Mart(
    "hiring_activity_by_weekday", schemas.WEEKDAY_MART, hiring_activity_by_weekday
)
MARTS = (SALARY, DEMAND, WEEKDAY)


def build_marts(
    cleaned: DataFrame, marts: Sequence[Mart] = MARTS
) -> dict[str, DataFrame]:
    """Build each mart, validate its schema and return the results keyed by name."""
    return {
        mart.name: enforce_schema(mart.build(cleaned), mart.schema) for mart in marts
    }


def preview(
    mart: DataFrame, sort_keys: Sequence[str] = MART_KEYS, count: int = 20
) -> DataFrame:
    """Return the first `count` rows ordered by `sort_keys`, with the row number in `position`."""
    position = F.row_number().over(Window.orderBy(*sort_keys))
    return mart.orderBy(*sort_keys).limit(count).select(position.alias("position"), "*")
