"""Helpers that prevent Spark from evaluating an expression repeatedly."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute `value`.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which repeats
    an expensive parse for each reference. It does not push a filter below a generator.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it, even inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
