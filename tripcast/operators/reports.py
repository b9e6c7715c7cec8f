"""The two fixed reports: mean trip duration by pickup hour and by payment type.

Both recompute the duration from the timestamps with the microsecond fraction
kept, and leave out trips whose duration is not above zero. Each is one scan
of three columns, a partial aggregate per task, a shuffle of at most a few
dozen rows per task, a final aggregate and a sort of the tiny result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast import schema as S
from tripcast.functions import durations
from tripcast.operators import running
from pyspark.sql import types as T

HOURLY_SCHEMA = T.StructType(
    [T.StructField("pickuphour", T.IntegerType()), T.StructField("avgduration", T.DoubleType())]
)
PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("payment_type", T.LongType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("avg_duration", T.DoubleType()),
    ]
)


def positive_durations(df: DataFrame) -> DataFrame:
    """Trips with an exact duration above zero: trip_id, pickup hour, payment type, duration in minutes."""
    minutes = durations.exact_minutes(S.PICKUP, S.DROPOFF)
    return df.select(
        S.KEY,
        durations.pickup_hour(S.PICKUP).alias("pickuphour"),
        "payment_type",
        minutes.alias("duration_minutes"),
    ).where(F.col("duration_minutes") > 0)


def order_report(df: DataFrame, key: str) -> DataFrame:
    """Sort a report ascending by its key with the null group last."""
    return df.orderBy(F.col(key).asc_nulls_last())


def avg_duration_by_hour(df: DataFrame) -> DataFrame:
    """Mean exact duration per pickup hour, ordered by hour; hours without trips have no row."""
    per_hour = (
        positive_durations(df)
        .groupBy("pickuphour")
        .agg(F.avg("duration_minutes").alias("avgduration"))
    )
    return order_report(per_hour, "pickuphour")


def payment_analysis(df: DataFrame) -> DataFrame:
    """Trip count and mean exact duration per payment type, null type last."""
    per_type = (
        positive_durations(df)
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("total_trips"), F.avg("duration_minutes").alias("avg_duration"))
    )
    return order_report(per_type, "payment_type")


def hourly_payment_matrix(df: DataFrame) -> DataFrame:
    """Trip count and mean exact duration per pickup hour and payment type, null type last in its hour."""
    cells = (
        positive_durations(df)
        .groupBy("pickuphour", "payment_type")
        .agg(F.count(F.lit(1)).alias("total_trips"), F.avg("duration_minutes").alias("avg_duration"))
    )
    return cells.orderBy("pickuphour", F.col("payment_type").asc_nulls_last())


def route_durations(df: DataFrame, path: str) -> DataFrame:
    """Trip count, mean and exact median duration per pair of pickup and dropoff zone, in travel direction.

    A pair may hold any share of the trips. ``path`` is a fresh folder for the counted durations.
    """
    pair = ["PULocationID", "DOLocationID"]
    trips = df.select(*pair, durations.exact_minutes(S.PICKUP, S.DROPOFF).alias("minutes")).where(F.col("minutes") > 0)
    totals = running.running_totals(trips, pair, "minutes", {"trips": F.count(F.lit(1))}, path)
    return totals.groupBy(*pair).agg(
        F.sum("trips").alias("total_trips"),
        (F.sum(F.col("minutes") * F.col("trips")) / F.sum("trips")).alias("avg_duration"),
        running.median("minutes", "trips").alias("median_duration"),
    )
