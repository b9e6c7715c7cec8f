"""Report jobs over standard silver: the hourly duration report and the payment report.

Each job returns the report and also writes it as JSON records, one object per
row with the report's field names, the form callers of the reports consume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators import lateness, reports
from tripcast.plans.silver import STANDARD_SILVER_SQL, standard_silver_of
from tripcast.plans.tables import TRIPS, table_path
from tripcast.sources import files
from tripcast.workspace import new_work_dir


def publish(report: DataFrame, path: str, schema, key: str) -> DataFrame:
    """Write a small report as JSON records and return it read back with its types and order."""
    files.write_json(report, path)
    return reports.order_report(files.read_json(report.sparkSession, path, schema), key)


def hourly_duration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip minutes per pickup hour over standard silver, as rows and as JSON records."""
    report = reports.avg_duration_by_hour(standard_silver_of(spark, data_dir))
    out = new_work_dir(spark, "avg-duration-by-hour")
    return publish(report, f"{out}/records", reports.HOURLY_SCHEMA, "pickuphour")


def payment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and mean minutes per payment type over standard silver, as rows and JSON records."""
    report = reports.payment_analysis(standard_silver_of(spark, data_dir))
    out = new_work_dir(spark, "payment-analysis")
    return publish(report, f"{out}/records", reports.PAYMENT_SCHEMA, "payment_type")


def hourly_payment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and mean minutes per pickup hour and payment type, to cross-check the two fixed reports."""
    return reports.hourly_payment_matrix(standard_silver_of(spark, data_dir))


def route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count, mean and median minutes for every pair of pickup and dropoff zone over standard silver."""
    return reports.route_durations(standard_silver_of(spark, data_dir), f"{new_work_dir(spark, 'route-report')}/durations")


def late_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw trips are stored after a trip with a later pickup, and their share."""
    return lateness.late_trips(files.read_trips(spark, table_path(data_dir, TRIPS)))


# The hourly report as DuckDB SQL over ``taxi_trips``, used by tests as the expected result.
HOURLY_DURATION_SQL = f"""
WITH silver AS ({STANDARD_SILVER_SQL}),
d AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickuphour,
         date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS m
  FROM silver
)
SELECT pickuphour, avg(m) AS avgduration FROM d WHERE m > 0 GROUP BY pickuphour ORDER BY pickuphour
"""

# The payment report as DuckDB SQL over ``taxi_trips``; the null payment type sorts last.
PAYMENT_REPORT_SQL = f"""
WITH silver AS ({STANDARD_SILVER_SQL}),
d AS (
  SELECT payment_type,
         date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS m
  FROM silver
)
SELECT payment_type, count(*) AS total_trips, avg(m) AS avg_duration
FROM d WHERE m > 0 GROUP BY payment_type ORDER BY payment_type NULLS LAST
"""

# The report by hour and payment type as DuckDB SQL over ``taxi_trips``.
HOURLY_PAYMENT_SQL = f"""
WITH silver AS ({STANDARD_SILVER_SQL}),
d AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickuphour, payment_type,
         date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS m
  FROM silver
)
SELECT pickuphour, payment_type, count(*) AS total_trips, avg(m) AS avg_duration
FROM d WHERE m > 0 GROUP BY ALL ORDER BY pickuphour, payment_type NULLS LAST
"""

# The late trips as DuckDB SQL over ``taxi_trips`` in one file.
LATE_TRIPS_SQL = """
WITH t AS (
  SELECT tpep_pickup_datetime AS p, max(tpep_pickup_datetime) OVER (
    ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM (SELECT tpep_pickup_datetime, row_number() OVER () AS n FROM taxi_trips)
)
SELECT count(*) AS total_trips, count(*) FILTER (p < latest) AS late_trips,
       count(*) FILTER (p < latest) / nullif(count(*), 0) AS late_share FROM t
"""

# The report by route as DuckDB SQL over ``taxi_trips``.
ROUTE_DURATIONS_SQL = f"""
WITH silver AS ({STANDARD_SILVER_SQL}),
d AS (
  SELECT PULocationID, DOLocationID,
         date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS m
  FROM silver
)
SELECT PULocationID, DOLocationID, count(*) AS total_trips, avg(m) AS avg_duration, quantile_cont(m, 0.5) AS median_duration
FROM d WHERE m > 0 GROUP BY ALL
"""
