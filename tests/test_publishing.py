from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.builders import make_raw_df, collect_sorted, make_vacancy
from vacancyflow import schemas
from vacancyflow.jobs import publishing
from vacancyflow.operators import marts
from vacancyflow.operators.cleaning import clean_vacancies
from vacancyflow.sinks.marts import FolderTarget, JdbcTarget, mart_target
from vacancyflow.storage import materialize

# Derby ships with Spark and runs in-process.
IN_MEMORY_DATABASE = "jdbc:derby:memory:marts;create=true"


@pytest.fixture(scope="module")
def cleaned(spark, rates):
    records = [
        make_vacancy(id=str(vacancy_id), name=name)
        for vacancy_id, name in enumerate(["Аналитик ", "", "QA", "QA"])
    ]
    return materialize(clean_vacancies(make_raw_df(spark, records), rates))


@pytest.mark.parametrize("kind", [FolderTarget, JdbcTarget])
def test_publish_overwrites_tables(spark, cleaned, tmp_path, kind):
    target = mart_target(IN_MEMORY_DATABASE if kind is JdbcTarget else str(tmp_path))
    assert isinstance(target, kind)
    publishing.publish(cleaned, target)
    publishing.publish(cleaned.where("vacancy_name != 'QA'"), target, [marts.SALARY])
    salaries_df = publishing.read_mart(spark, target, marts.SALARY)
    assert collect_sorted(salaries_df) == [
        ("", "Москва", 150_000),
        ("Аналитик ", "Москва", 150_000),
    ]
    assert collect_sorted(publishing.reconcile(spark, target)) == [
        (marts.SALARY.name, 2, 300_000),
        (marts.DEMAND.name, 3, 4),
        (marts.WEEKDAY.name, 1, 4),
    ]


def test_jdbc_row_count_mismatch_raises(cleaned, monkeypatch):
    monkeypatch.setattr(JdbcTarget, "_count", lambda *_: 7)
    with pytest.raises(RuntimeError, match="7 rows instead of 1"):
        publishing.publish(
            cleaned, JdbcTarget(IN_MEMORY_DATABASE, attempts=1), [marts.WEEKDAY]
        )


@pytest.fixture
def database(request) -> JdbcTarget:
    return JdbcTarget(f"jdbc:derby:memory:{request.node.originalname};create=true")


def read_jdbc_tables(spark, database: JdbcTarget) -> dict[str, list[tuple]]:
    table_names = spark.read.jdbc(
        database.url,
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') names",
    ).collect()
    return {
        name: collect_sorted(spark.read.jdbc(database.url, name))
        for (name,) in table_names
    }


def test_failed_insert_preserves_existing_jdbc_table(spark, database):
    database.replace("mart", spark.range(2))
    with database.connect(spark) as connection:
        connection.transact('ALTER TABLE mart ADD CONSTRAINT small CHECK ("id" < 50)')
    with pytest.raises(Py4JJavaError, match="SMALL"):
        database.replace("mart", spark.range(40, 60))
    assert read_jdbc_tables(spark, database) == {"MART": [(0,), (1,)]}


def test_failed_task_preserves_existing_jdbc_table(spark, database):
    narrow_column_target = replace(
        database, properties={"createTableColumnTypes": "name VARCHAR(1)"}
    )
    narrow_column_target.replace("mart", spark.sql("SELECT 'a' AS name"))
    with pytest.raises(Exception, match="truncation"):
        narrow_column_target.replace(
            "mart", spark.range(0, 12, 1, 4).selectExpr("string(id) AS name")
        )
    assert read_jdbc_tables(spark, database) == {"MART": [("a",)]}


def test_duplicated_staging_rows_trigger_retry(spark, database, monkeypatch):
    row_counts = [3, 6]
    monkeypatch.setattr(JdbcTarget, "_count", lambda *_: row_counts.pop())
    database.replace("mart", spark.range(3))
    assert not row_counts and read_jdbc_tables(spark, database) == {
        "MART": [(0,), (1,), (2,)]
    }


def test_jdbc_replace_preserves_views_and_recreates_table_only_when_columns_change(
    spark, database
):
    database.replace("app.mart", spark.sql("SELECT 1 AS a, 2 AS `from`"))
    with database.connect(spark) as connection:
        connection.transact('CREATE VIEW report AS SELECT "from" FROM mart')
    database.replace("app.mart", spark.sql("SELECT 4 AS `from`, 3 AS a"))
    assert collect_sorted(spark.read.jdbc(database.url, "report")) == [(4,)]
    with pytest.raises(Py4JJavaError, match="REPORT"):
        database.replace("app.mart", spark.range(1))
    assert read_jdbc_tables(spark, database) == {"MART": [(3, 4)]}
    with database.connect(spark) as connection:
        connection.transact("DROP VIEW report")
    database.replace("app.mart", spark.range(1))
    assert read_jdbc_tables(spark, database) == {"MART": [(0,)]}


def test_jdbc_target_repr_omits_credentials():
    # Dummy password, not a real credential.
    assert "hunter" not in repr(JdbcTarget(IN_MEMORY_DATABASE, {"password": "hunter2"}))


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (
            lambda df: df.drop("demand_count"),
            "demand_count must be bigint but is missing",
        ),
        (
            lambda df: df.withColumn("demand_count", F.lit("1")),
            "demand_count must be bigint but is string",
        ),
    ],
)
def test_nothing_is_published_if_any_mart_fails_schema_validation(
    cleaned, tmp_path, damage, message
):
    invalid_mart = replace(
        marts.DEMAND, build=lambda df: damage(marts.DEMAND.build(df))
    )
    with pytest.raises(schemas.SchemaError, match=message):
        publishing.publish(
            cleaned, FolderTarget(str(tmp_path)), [marts.SALARY, invalid_mart]
        )
    assert not list(tmp_path.iterdir())
