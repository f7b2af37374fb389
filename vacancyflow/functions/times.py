"""Parse publication timestamps and extract date parts, independently of the session time zone."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
_OFFSET_PATTERN = r"(Z|[+-]\d\d:?\d\d)"
_SECONDS_PER_DAY = 86_400


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 string as a timestamp, returning null if invalid. Assumes UTC if there is no offset."""
    text = F.trim(text)
    with_offset = (
        F.when(text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z"), text)
        .when(
            text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(text.rlike(rf"^{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp")


def _wall_clock_seconds(timestamp: Column | str, zone: Column | str) -> Column:
    is_utc = isinstance(zone, str) and zone == "UTC"
    return F.unix_seconds(
        timestamp if is_utc else F.from_utc_timestamp(timestamp, zone)
    )


def local_date(timestamp: Column | str, zone: Column | str = "UTC") -> Column:
    """Return the date of a timestamp in the given time zone."""
    return F.date_from_unix_date(
        F.floor(_wall_clock_seconds(timestamp, zone) / _SECONDS_PER_DAY).cast("int")
    )


def local_hour(timestamp: Column | str, zone: Column | str = "UTC") -> Column:
    """Return the hour (0-23) of a timestamp in the given time zone."""
    return (F.pmod(_wall_clock_seconds(timestamp, zone), _SECONDS_PER_DAY) / 3600).cast(
        "int"
    )


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, where Monday is 1 and Sunday is 7."""
    return F.weekday(day) + 1


def aligned_day_of_week(day: Column | str) -> Column:
    """Return a date's position (1-7) in weeks aligned to the first of the month. This is not the calendar weekday."""
    return (F.dayofmonth(day) - 1) % 7 + 1


def calendar_parts(timestamp: Column | str, zone: Column | str = "UTC") -> list[Column]:
    """Return the five calendar columns of the cleaned table."""
    day = local_date(timestamp, zone)
    return [
        aligned_day_of_week(day).alias("day_of_week"),
        local_hour(timestamp, zone).alias("hour"),
        F.dayofmonth(day).alias("day"),
        F.month(day).alias("month"),
        F.year(day).alias("year"),
    ]


def on_days(column: str, days: Collection[date]) -> Column:
    """Check whether a date column is in `days`. Enables partition pruning when used on a partition column."""
    date_literals = ", ".join(f"DATE'{day}'" for day in sorted(days))
    return F.expr(f"{column} IN ({date_literals})" if days else "false")


def dates_between(first: Column | str, last: Column | str, step: int = 1) -> Column:
    """Return an array of dates from `first` to `last` inclusive, `step` days apart."""
    return F.transform(
        F.sequence(F.unix_date(first), F.unix_date(last), F.lit(step)),
        F.date_from_unix_date,
    )
