"""Trip durations and calendar parts, read from wall-clock (zone-less) timestamps.

Two durations exist on purpose. Cleaning truncates each time to whole seconds
before subtracting, so 10:00:00.9 to 10:00:01.1 is one second. The reports
subtract first and keep the microseconds, so the same trip is 0.2 seconds.
Both work on ``TIMESTAMP_NTZ`` values, so a trip across a daylight-saving change
keeps its face-value length whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_second_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Minutes between two times after cutting each to whole epoch seconds; null if either is null."""
    return (F.unix_timestamp(dropoff) - F.unix_timestamp(pickup)) / 60


def exact_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Minutes between two times with the microsecond fraction kept; null if either is null."""
    pickup = F.col(pickup) if isinstance(pickup, str) else pickup
    dropoff = F.col(dropoff) if isinstance(dropoff, str) else dropoff
    return F.timestamp_diff("MICROSECOND", pickup, dropoff) / 60_000_000


def pickup_hour(ts: str | Column) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(ts)


def weekday(ts: str | Column) -> Column:
    """Day of week, 1 for Sunday through 7 for Saturday."""
    return F.dayofweek(ts)


def month_of(ts: str | Column) -> Column:
    """Month, 1 to 12."""
    return F.month(ts)
