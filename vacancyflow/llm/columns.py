"""Column expressions shared by the operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancyflow.functions.evaluation import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a numeric array. `combine` must have 0 as its identity element.

    The stride doubles on each pass, so the scan takes O(n log n) steps; appending would take O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(numbers: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(numbers), F.lit(1))).cast("int")
        )
        return F.aggregate(steps, numbers, scan_step)

    return let(values.cast("array<bigint>"), scan)
