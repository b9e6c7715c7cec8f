"""Data-quality counts of raw trips: how many records each cleaning rule acts on.

One scan and one global aggregate of conditional counts (partial per task),
unpivoted into one row per check, so the report costs about as much as a
count of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast import schema as S
from tripcast.functions import durations

# Check names, in report order, with what each counts.
CHECKS = [
    ("rows", "every record"),
    ("missing_dropoff", "dropoff time is null"),
    ("non_positive_duration", "whole-second duration is zero or negative"),
    ("sub_second_time", "pickup or dropoff has a fraction of a second"),
    ("missing_distance", "distance is null or NaN"),
    ("non_positive_distance", "distance is zero or negative"),
    ("distance_over_limit", "distance is above 200 miles"),
    ("missing_meter_details", "passenger count is null"),
    ("zero_passengers", "passenger count is 0"),
    ("missing_payment_type", "payment type is null"),
    ("negative_total", "charged total is below zero"),
]


def _has_fraction(column: str):
    """True when a zone-less time carries a fraction of a second."""
    seconds = F.date_part(F.lit("SECOND"), F.col(column))
    return seconds != F.floor(seconds)


def quality_counts(trips: DataFrame) -> DataFrame:
    """One row per check: ``check_name, n_rows``."""
    minutes = durations.whole_second_minutes(S.PICKUP, S.DROPOFF)
    distance = F.col("trip_distance")
    conditions = {
        "rows": F.lit(True),
        "missing_dropoff": F.col(S.DROPOFF).isNull(),
        "non_positive_duration": minutes <= 0,
        "sub_second_time": _has_fraction(S.PICKUP) | _has_fraction(S.DROPOFF),
        "missing_distance": distance.isNull() | F.isnan(distance),
        "non_positive_distance": distance <= 0,
        "distance_over_limit": (distance > S.MAX_DISTANCE) & ~F.isnan(distance),
        "missing_meter_details": F.col("passenger_count").isNull(),
        "zero_passengers": F.col("passenger_count") == 0,
        "missing_payment_type": F.col("payment_type").isNull(),
        "negative_total": F.col("total_amount") < 0,
    }
    counts = trips.agg(*[F.count_if(F.coalesce(conditions[name], F.lit(False))).alias(name) for name, _ in CHECKS])
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("n_rows")) for name, _ in CHECKS])
        ).alias("c")
    ).select("c.check_name", "c.n_rows")
