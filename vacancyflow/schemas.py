"""Schemas for the inputs, the cleaned table and the marts."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_DATE = DateType()


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_NAME_STRUCT = _struct(name=_TEXT)
_ID_NAME_STRUCT = _struct(id=_TEXT, name=_TEXT)
_SALARY_RANGE = {"from": _DOUBLE, "to": _DOUBLE, "currency": _TEXT}

# The vacancy fields required by the cleaning step.
REQUIRED_FIELDS = _struct(
    id=_TEXT,
    name=_TEXT,
    employer=_NAME_STRUCT,
    area=_NAME_STRUCT,
    salary=_struct(**_SALARY_RANGE),
    experience=_NAME_STRUCT,
    employment=_NAME_STRUCT,
    published_at=_TEXT,
)

RAW_VACANCIES = _struct(
    dump_date=_DATE,
    id=_TEXT,
    name=_TEXT,
    employer=_ID_NAME_STRUCT,
    area=_ID_NAME_STRUCT,
    salary=_struct(**_SALARY_RANGE, gross=BooleanType()),
    experience=_NAME_STRUCT,
    employment=_NAME_STRUCT,
    published_at=_TEXT,
    snippet=_struct(requirement=_TEXT, responsibility=_TEXT),
    professional_roles=ArrayType(_ID_NAME_STRUCT),
)

SEARCH_PAGES = _struct(
    search_id=_LONG,
    run_date=_DATE,
    tag=_TEXT,
    page=_INT,
    status=_INT,
    fetched_at=TimestampType(),
    body=_TEXT,
)
DUMP_FILES = _struct(path=_TEXT, modified_at=TimestampType(), content=_TEXT)
RATE_DOCUMENTS = _struct(rate_date=_DATE, body=BinaryType())
AREA_DIRECTORY = _struct(area_id=_TEXT, parent_id=_TEXT, name=_TEXT)

CLEANED = _struct(
    vacancy_id=_LONG,
    vacancy_name=_TEXT,
    employer_name=_TEXT,
    region_name=_TEXT,
    average_salary=_DOUBLE,
    experience=_TEXT,
    employment=_TEXT,
    publish_date=_TEXT,
    day_of_week=_INT,
    hour=_INT,
    day=_INT,
    month=_INT,
    year=_INT,
)

SALARY_MART = _struct(vacancy_name=_TEXT, region_name=_TEXT, average_salary=_DOUBLE)
DEMAND_MART = _struct(vacancy_name=_TEXT, region_name=_TEXT, demand_count=_LONG)
WEEKDAY_MART = _struct(weekday=_INT, vacancy_count=_LONG)


def prepend_date_column(schema: StructType, column: str) -> StructType:
    """Return `schema` with a date partition column prepended."""
    return StructType([StructField(column, _DATE), *schema])


def missing_fields(actual: StructType, required: StructType) -> list[str]:
    """Return the dotted paths of required fields missing from `actual`."""
    missing = []
    for field in required:
        actual_type = (
            actual[field.name].dataType if field.name in actual.names else None
        )
        if isinstance(field.dataType, StructType):
            children = (
                actual_type if isinstance(actual_type, StructType) else StructType()
            )
            missing += [
                f"{field.name}.{child}"
                for child in missing_fields(children, field.dataType)
            ]
        elif actual_type is None:
            missing.append(field.name)
    return missing


def _merge_types(inferred: DataType | None, required: DataType) -> DataType:
    if isinstance(inferred, StructType) and isinstance(required, StructType):
        return merge_schemas(inferred, required)
    if isinstance(inferred, ArrayType) and isinstance(required, ArrayType):
        return ArrayType(_merge_types(inferred.elementType, required.elementType))
    return required


def merge_schemas(inferred: StructType, required: StructType) -> StructType:
    """Merge `required` into `inferred`, adding missing fields and enforcing the required types.

    Schema inference alone types a struct as a string when it is null throughout a batch.
    """
    fields = {field.name: field.dataType for field in inferred}
    for field in required:
        inferred_type = fields.get(field.name)
        fields[field.name] = _merge_types(inferred_type, field.dataType)
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )
