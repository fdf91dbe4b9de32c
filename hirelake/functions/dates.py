"""Date arithmetic on TIMESTAMP_NTZ values in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def from_epoch_micros(micros: Column) -> Column:
    return epoch() + F.expr("INTERVAL '0.000001' SECOND") * micros


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18, 6)")


def day_of(column: str) -> Column:
    return F.col(column).cast("date")


def week_of(column: str) -> Column:
    """Truncate to the Monday of the week."""
    return F.trunc(day_of(column), "week")


def month_of(column: str) -> Column:
    """Truncate to the first day of the month."""
    return F.trunc(day_of(column), "month")
