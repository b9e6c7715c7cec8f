"""The scheduled cleaning job: raw trips to the standard silver table.

The silver folder is written first and replaced on every run; the database copy
is then filled from the written files, so the raw trips are scanned once and both
copies hold the same rows. A target folder that overlaps the source is refused.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripcast import schema as S
from tripcast.operators import cleaning
from tripcast.plans.tables import TRIPS, table_path
from tripcast.sources import files, jdbc
from tripcast.workspace import new_work_dir

SILVER_TABLE = "taxi_silver"
DATABASE_KEY = "spark.tripcast.database.url"


@dataclass(frozen=True)
class DatabaseTarget:
    """A JDBC table that receives a copy of silver."""

    url: str
    table: str = SILVER_TABLE
    options: tuple = ()


def database_target(spark: SparkSession, work: str) -> DatabaseTarget:
    """The database that the session's ``spark.tripcast.database.url`` names, with a table for this run.

    Only a local session may leave it unset: it gets a database inside its own process, which
    the executors of a cluster could not share.
    """
    run = work.rsplit("/", 1)[-1].replace("-", "_")
    url = spark.conf.get(DATABASE_KEY, None)
    if url:
        return DatabaseTarget(url, f"{SILVER_TABLE}_{run}")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {DATABASE_KEY} to the JDBC address of a database that all executors reach")
    return DatabaseTarget(jdbc.embedded_url(run))


def build_standard_silver(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    database: DatabaseTarget | None = None,
) -> DataFrame:
    """Clean ``source`` into the silver folder ``target`` (replaced), optionally copy it to a database.

    Returns the silver table as read back from ``target``.
    """
    bronze = files.read_trips(spark, source)
    silver = cleaning.standard_silver(bronze)
    files.write_parquet(silver, target, source=source)
    written = files.read_silver(spark, target)
    if database is not None:
        jdbc.write_jdbc(written, database.url, database.table, **dict(database.options))
    return written


def silver_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard silver of the data folder's trips, written as files and to the session's database."""
    work = new_work_dir(spark, "silver-standard")
    db = database_target(spark, work)
    return build_standard_silver(spark, table_path(data_dir, TRIPS), f"{work}/silver", database=db)


def read_database_silver(spark: SparkSession, database: DatabaseTarget) -> DataFrame:
    """The database copy of silver with the silver column types, split into range scans on trip_id."""
    raw = jdbc.read_jdbc(
        spark,
        database.url,
        database.table,
        partition_column=S.KEY,
        **dict(database.options),
    )
    return jdbc.restore_types(raw, S.SILVER_SCHEMA)


def scan_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver written by the scheduled cleaning, read back from its database copy."""
    work = new_work_dir(spark, "scan-jdbc")
    db = database_target(spark, work)
    build_standard_silver(spark, table_path(data_dir, TRIPS), f"{work}/silver", database=db)
    return read_database_silver(spark, db)


def standard_silver_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard silver of the data folder's trips as a lazy plan (nothing written)."""
    return cleaning.standard_silver(files.read_trips(spark, table_path(data_dir, TRIPS)))


# Standard silver written as DuckDB SQL over the raw ``taxi_trips`` table: the
# statement that tests compare the Spark cleaning with.
STANDARD_SILVER_SQL = """
SELECT * FROM (
  SELECT t.*,
         (floor(epoch_us(tpep_dropoff_datetime) / 1e6)
          - floor(epoch_us(tpep_pickup_datetime) / 1e6)) / 60 AS duration_minutes,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickuphour,
         CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS dayof_week,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
  FROM taxi_trips t
) s
WHERE duration_minutes > 0 AND trip_distance > 0 AND trip_distance <= 200
"""
