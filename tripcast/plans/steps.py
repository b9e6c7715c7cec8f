"""Jobs that run one cleaning or selection step over a data folder's raw trips or silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast import schema as S
from tripcast.operators import cleaning, profiling, quality, reports, sampling
from tripcast.plans.silver import STANDARD_SILVER_SQL, standard_silver_of
from tripcast.plans.tables import TRIPS, table_path
from tripcast.sources import files


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trips of the data folder, as stored."""
    return files.read_trips(spark, table_path(data_dir, TRIPS))


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip with its whole-second duration in minutes."""
    return cleaning.with_duration(raw_trips(spark, data_dir))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip with missing meter details filled by the notebook's defaults."""
    return cleaning.fill_defaults(raw_trips(spark, data_dir))


def filter_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with a positive duration and a distance in (0, 200]."""
    return cleaning.valid_trips(cleaning.with_duration(raw_trips(spark, data_dir)))


def filter_occupied_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled raw trips that are valid and carried at least one passenger."""
    filled = cleaning.with_duration(cleaning.fill_defaults(raw_trips(spark, data_dir)))
    return cleaning.valid_trips(filled, require_passengers=True)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip with pickup hour, weekday and month."""
    return cleaning.with_time_features(raw_trips(spark, data_dir))


def positive_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip whose exact duration is above zero, with hour and payment type."""
    return reports.positive_durations(raw_trips(spark, data_dir))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with rows repeated in every column removed."""
    return cleaning.deduplicate(raw_trips(spark, data_dir))


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard silver projected onto the eighteen profiled numeric columns."""
    return profiling.select_numeric(standard_silver_of(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five raw trips in trip id order, with the stored columns and types.

    The stored schema (names, types, nullability) is printed; the same
    facts as data are :func:`tripcast.operators.sampling.schema_rows`.
    """
    raw = raw_trips(spark, data_dir)
    raw.printSchema()
    return sampling.preview(raw, 5)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded, keyed ten percent sample of standard silver."""
    return sampling.sample_by_key(standard_silver_of(spark, data_dir), 0.1, 42)


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw trips each cleaning rule acts on, one row per check."""
    return quality.quality_counts(raw_trips(spark, data_dir))


def training_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 50,000 standard silver rows in trip id order."""
    return sampling.cap_rows(standard_silver_of(spark, data_dir), 50_000)


# Expected results as DuckDB SQL over the raw tables, used by tests.
_BRONZE = ", ".join(S.BRONZE_COLUMNS)
TRIP_DURATION_SQL = """
SELECT *, (floor(epoch_us(tpep_dropoff_datetime) / 1e6)
           - floor(epoch_us(tpep_pickup_datetime) / 1e6)) / 60 AS duration_minutes
FROM taxi_trips
"""
FILL_DEFAULTS_SQL = """
SELECT trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       coalesce(passenger_count, 1) AS passenger_count, trip_distance,
       coalesce(RatecodeID, 1) AS RatecodeID, coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag,
       PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount,
       CASE WHEN congestion_surcharge IS NULL OR isnan(congestion_surcharge) THEN 0.0
            ELSE congestion_surcharge END AS congestion_surcharge,
       CASE WHEN Airport_fee IS NULL OR isnan(Airport_fee) THEN 0.0 ELSE Airport_fee END AS Airport_fee,
       cbd_congestion_fee
FROM taxi_trips
"""
FILTER_VALID_SQL = f"""
SELECT * FROM ({TRIP_DURATION_SQL}) d
WHERE duration_minutes > 0 AND trip_distance > 0 AND trip_distance <= 200
"""
FILTER_OCCUPIED_SQL = f"""
SELECT *, (floor(epoch_us(tpep_dropoff_datetime) / 1e6)
           - floor(epoch_us(tpep_pickup_datetime) / 1e6)) / 60 AS duration_minutes
FROM ({FILL_DEFAULTS_SQL}) f
WHERE (floor(epoch_us(tpep_dropoff_datetime) / 1e6) - floor(epoch_us(tpep_pickup_datetime) / 1e6)) > 0
  AND trip_distance > 0 AND trip_distance <= 200 AND passenger_count > 0
"""
TIME_FEATURES_SQL = """
SELECT *, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickuphour,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS dayof_week,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
FROM taxi_trips
"""
POSITIVE_DURATIONS_SQL = """
SELECT * FROM (
  SELECT trip_id, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickuphour, payment_type,
         date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS duration_minutes
  FROM taxi_trips
) d WHERE duration_minutes > 0
"""
DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM taxi_trips"
SELECT_NUMERIC_SQL = f"SELECT {', '.join(S.NUMERIC_COLUMNS)} FROM ({STANDARD_SILVER_SQL}) s"
_ALL_FIRST = ", ".join(f"{c} NULLS FIRST" for c in S.BRONZE_COLUMNS)
PREVIEW_SQL = f"SELECT * FROM taxi_trips ORDER BY {_ALL_FIRST} LIMIT 5"
_SILVER_FIRST = ", ".join(f"{c} NULLS FIRST" for c in S.SILVER_COLUMNS)
TRAINING_CAP_SQL = f"SELECT * FROM ({STANDARD_SILVER_SQL}) s ORDER BY {_SILVER_FIRST} LIMIT 50000"
SAMPLE_ROWS_SQL = f"""
SELECT * FROM ({STANDARD_SILVER_SQL}) s WHERE md5('42:' || CAST(trip_id AS VARCHAR)) < '1999999a'
"""
TRIP_QUALITY_SQL = """
WITH t AS (
  SELECT *, (floor(epoch_us(tpep_dropoff_datetime) / 1e6)
             - floor(epoch_us(tpep_pickup_datetime) / 1e6)) / 60 AS m
  FROM taxi_trips
), c AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS missing_dropoff,
         count(*) FILTER (WHERE m <= 0) AS non_positive_duration,
         count(*) FILTER (WHERE epoch_us(tpep_pickup_datetime) % 1000000 <> 0
                            OR epoch_us(tpep_dropoff_datetime) % 1000000 <> 0) AS sub_second_time,
         count(*) FILTER (WHERE trip_distance IS NULL OR isnan(trip_distance)) AS missing_distance,
         count(*) FILTER (WHERE trip_distance <= 0) AS non_positive_distance,
         count(*) FILTER (WHERE trip_distance > 200 AND NOT isnan(trip_distance)) AS distance_over_limit,
         count(*) FILTER (WHERE passenger_count IS NULL) AS missing_meter_details,
         count(*) FILTER (WHERE passenger_count = 0) AS zero_passengers,
         count(*) FILTER (WHERE payment_type IS NULL) AS missing_payment_type,
         count(*) FILTER (WHERE total_amount < 0) AS negative_total
  FROM t
)
SELECT check_name, CAST(n_rows AS BIGINT) AS n_rows
FROM c UNPIVOT (n_rows FOR check_name IN (rows, missing_dropoff, non_positive_duration, sub_second_time,
  missing_distance, non_positive_distance, distance_over_limit, missing_meter_details, zero_passengers,
  missing_payment_type, negative_total))
"""
