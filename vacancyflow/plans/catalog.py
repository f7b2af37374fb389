"""Registry of named queries, with reference SQL for most of them."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vacancyflow.plans import (
    cleaning,
    demand,
    employers,
    estimates,
    ingestion,
    lifecycle,
    marts,
    salaries,
    skills,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingestion,
    cleaning,
    marts,
    lifecycle,
    salaries,
    demand,
    employers,
    skills,
    estimates,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/*.sql")}


def _steps(name: str, ctes: dict[str, str]) -> str:
    """Return a file's SQL and recursively add its `-- uses:` dependencies, optionally aliased, to `ctes`."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            source, _, alias = dependency.partition(" AS ")
            if (alias or source) not in ctes:
                ctes[alias or source] = _steps(source, ctes)
    return sql


def load_sql_definitions() -> dict[str, str]:
    """Return the reference DuckDB statement over the input tables for each query expressible in SQL.

    The statements are kept simple and written independently of the Spark plans; the tests compare their results.
    """
    definitions = {}
    for name in QUERIES.keys() & _SQL_FILES.keys():
        ctes: dict[str, str] = {}
        ctes["result"] = _steps(name, ctes)
        ctes_sql = ",\n".join(
            f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
        )
        definitions[name] = f"WITH {ctes_sql}\nSELECT * FROM result"
    return dict(sorted(definitions.items()))
