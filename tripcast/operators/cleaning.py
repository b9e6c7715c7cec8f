"""Turning bronze trips into silver ones.

Two cleanings exist. The scheduled ("standard") one adds the duration, keeps
valid trips and adds calendar columns; it never fills, deduplicates or trims.
The notebook ("strict") one fills missing meter details first, also requires a
passenger, then drops repeated rows before the outlier passes. Every step here
is narrow except :func:`deduplicate`, so Spark fuses the chain into the scan's
stage and pushes the distance bounds into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast import schema as S
from tripcast.functions import durations


def with_duration(df: DataFrame) -> DataFrame:
    """Add ``duration_minutes`` from whole-second pickup and dropoff times; nothing is dropped."""
    return df.withColumn("duration_minutes", durations.whole_second_minutes(S.PICKUP, S.DROPOFF))


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Replace nulls (and NaN in the double columns) of the meter details with the notebook's defaults."""
    return df.fillna(dict(defaults or S.FILL_DEFAULTS))


def valid_trips(df: DataFrame, *, max_distance: float = S.MAX_DISTANCE, require_passengers: bool = False) -> DataFrame:
    """Keep trips with a positive duration and a distance in (0, max_distance].

    A null duration, or a null or NaN distance, fails. With ``require_passengers``
    a trip must also have a passenger count above zero.
    """
    distance = F.col("trip_distance")
    keep = (F.col("duration_minutes") > 0) & (distance > 0) & (distance <= max_distance) & ~F.isnan(distance)
    if require_passengers:
        keep = keep & (F.col("passenger_count") > 0)
    return df.where(keep)


def with_time_features(df: DataFrame) -> DataFrame:
    """Add ``pickuphour`` (0-23), ``dayof_week`` (1 Sunday to 7 Saturday) and ``month`` of the pickup."""
    return df.withColumns(
        {
            "pickuphour": durations.pickup_hour(S.PICKUP),
            "dayof_week": durations.weekday(S.PICKUP),
            "month": durations.month_of(S.PICKUP),
        }
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column; nulls, and NaN, count as equal to themselves.

    Spark runs it as a partial aggregate in each task, then a shuffle on all
    columns, so copies that sit in the same file split never cross the network.
    """
    return df.dropDuplicates()


def standard_silver(bronze: DataFrame) -> DataFrame:
    """The scheduled cleaning: duration, validity filter, calendar columns; repeats stay."""
    return bronze.transform(with_duration).transform(valid_trips).transform(with_time_features)


def strict_filtered(bronze: DataFrame) -> DataFrame:
    """The notebook's steps before deduplication: fill, duration, validity with passengers, calendar."""
    return (
        bronze.transform(fill_defaults)
        .transform(with_duration)
        .transform(lambda d: valid_trips(d, require_passengers=True))
        .transform(with_time_features)
    )


def strict_deduplicated(bronze: DataFrame) -> DataFrame:
    """The notebook's cleaning up to and including the removal of repeated rows."""
    return deduplicate(strict_filtered(bronze))
