"""Column functions for salary ranges and exchange rates."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The job board's currency code for the rouble.
BASE_CURRENCY = "RUR"
# Absolute tolerance, in roubles, for treating two amounts as equal.
SALARY_TOLERANCE = 0.01


def salary_midpoint(
    low: Column | str, high: Column | str, one_sided: Literal["drop", "use"] = "drop"
) -> Column:
    """Return the midpoint of a salary range. If one bound is 0 (open-ended), return the other bound.

    Returns null if a bound is null or NaN, unless `one_sided` is "use" and the other bound is known.
    """
    if one_sided not in ("drop", "use"):
        raise ValueError(f"one_sided must be 'drop' or 'use', not {one_sided!r}")
    low = F.nanvl(low, F.lit(None))
    high = F.nanvl(high, F.lit(None))
    midpoint = F.when((low != 0) & (high != 0), (low + high) / 2).otherwise(low + high)
    return midpoint if one_sided == "drop" else F.coalesce(midpoint, low, high)


def to_base_currency(amount: Column, rate: Column) -> Column:
    """Convert an amount to roubles without rounding."""
    return amount * rate


def is_positive_finite(amount: Column) -> Column:
    """Check that an amount is safe for ratios and logarithms. NaN fails because Spark orders it above infinity."""
    return (amount > 0) & (amount < float("inf"))


def parse_decimal_comma(text: Column) -> Column:
    """Parse a number with a comma or point as its decimal separator, returning null if invalid."""
    is_numeric = text.rlike(r"^\s*[+-]?(\d+[.,]?\d*|[.,]\d+)\s*$")
    return F.when(is_numeric, F.translate(text, ",", ".").try_cast("double"))


def unit_rate(value: Column, nominal: Column) -> Column:
    """Convert a quote for `nominal` units to roubles per unit. Returns null if `nominal` is invalid or zero."""
    return F.try_divide(
        parse_decimal_comma(value),
        F.when(nominal.rlike(r"^\d+\z"), nominal.try_cast("double")),
    )
