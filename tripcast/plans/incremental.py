"""Standard silver kept up to date delivery by delivery, with a summary of every day's values beside it.

A table folder holds three things:

* ``days/pickup_date=.../version=...``: silver rows by pickup date;
* ``summaries/pickup_date=.../version=...``: per day and outlier column a fixed number of evenly ranked values;
* ``ledger``: one JSON record per delivery taken, naming the days it wrote and their version.

A delivery's new trips are joined to the current rows of the days they belong to, and these days are written
under a version of their own; all other days keep their files. The ledger record comes last and makes the
delivery count. Readers open each day's latest version in the ledger, so they see a delivery whole or not
at all. A delivery that fails leaves files that nothing refers to, and can be offered again; one that the
ledger holds is skipped. One run at a time may write to a table. Versions that were replaced stay until
your retention rules expire them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tripcast import schema as S
from tripcast.functions.numbers import number_array
from tripcast.operators import cleaning
from tripcast.operators.quantiles import DEFAULT_ACCURACY
from tripcast.plans.tables import TRIPS, table_path
from tripcast.sources import files, paths
from tripcast.workspace import new_work_dir

DATE = "pickup_date"
LEDGER = "delivery int, rows_read bigint, rows_kept bigint, days_rewritten bigint, silver_rows bigint, version string, days array<date>, place int"
#: Values in a day's summary. Each stands for as many of the day's values, so a quartile is off by 0.1 % in rank.
POINTS = 500


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """One row per delivery taken, in the order of ``place``."""
    path = f"{table}/ledger"
    return spark.read.schema(LEDGER).json(path) if paths.exists(spark, path) else spark.createDataFrame([], LEDGER)


def _versions(ledger: Sequence) -> dict[dt.date, str]:
    """The latest version of every day."""
    return {day: taken.version for taken in sorted(ledger, key=lambda taken: taken.place) for day in taken.days}


def _read_days(spark: SparkSession, folder: str, versions: dict[dt.date, str]) -> DataFrame:
    """The given versions of days, read from their own folders only."""
    return spark.read.option("basePath", folder).parquet(*[f"{folder}/{DATE}={day}/version={v}" for day, v in sorted(versions.items())])


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Silver of all deliveries taken."""
    versions = _versions(read_ledger(spark, table).collect())
    if not versions:
        return spark.createDataFrame([], S.SILVER_SCHEMA)
    return _read_days(spark, f"{table}/days", versions).select(*S.SILVER_COLUMNS)


def summarise(silver: DataFrame) -> DataFrame:
    """Per pickup date and outlier column the number of values and ``POINTS`` of them; null and NaN are no values."""
    shares = number_array(((i + 0.5) / POINTS for i in range(POINTS)), "double")
    columns = list(S.OUTLIER_COLUMNS)
    number = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    values = silver.select(DATE, *[number(c).alias(c) for c in columns]).unpivot([DATE], columns, "column_name", "value")
    return values.where(F.col("value").isNotNull()).groupBy(DATE, "column_name").agg(
        F.count("value").alias("n"), F.percentile_approx("value", shares, DEFAULT_ACCURACY).alias("points")
    )


def _write_days(rows: DataFrame, folder: str, version: str) -> None:
    # Rebalancing gathers a day's rows into few files and splits a day that is too large for one task.
    rows.hint("rebalance", DATE).withColumn("version", F.lit(version)).write.mode("append").partitionBy(DATE, "version").parquet(folder)


def add_delivery(spark: SparkSession, table: str, delivery: int, trips: DataFrame) -> bool:
    """Clean one delivery of raw trips into the table; returns False if the ledger already holds it."""
    ledger = read_ledger(spark, table).collect()
    if any(taken.delivery == delivery for taken in ledger):
        return False
    version = f"{delivery}-{uuid.uuid4().hex[:12]}"
    staged = f"{new_work_dir(spark, 'delivery')}/silver"
    # The write that reads the delivery also gives both counts and the days, so no other scan is needed for them.
    offered, cleaned, rows = Observation(), Observation(), F.count(F.lit(1)).alias("rows")
    silver = cleaning.standard_silver(trips.observe(offered, rows)).withColumn(DATE, F.to_date(S.PICKUP))
    files.write_parquet(silver.observe(cleaned, rows, F.collect_set(DATE).alias("days")), staged)
    new = spark.read.parquet(staged)
    kept, days = cleaned.get["rows"], sorted(cleaned.get["days"])
    if days:
        versions = _versions(ledger)
        known = {day: versions[day] for day in days if day in versions}
        whole = new
        if known:
            whole = new.unionByName(_read_days(spark, f"{table}/days", known).select(*new.columns))
        _write_days(whole, f"{table}/days", version)
        written = _read_days(spark, f"{table}/days", dict.fromkeys(days, version))
        _write_days(summarise(written), f"{table}/summaries", version)
    before = max(ledger, key=lambda taken: taken.place).silver_rows if ledger else 0
    row = (delivery, offered.get["rows"], kept, len(days), before + kept, version, days, len(ledger))
    spark.createDataFrame([row], LEDGER).coalesce(1).write.mode("append").json(f"{table}/ledger")
    return True


def rolling_quartiles(spark: SparkSession, table: str, days: int = 7) -> DataFrame:
    """Quartiles of each outlier column over every span of ``days`` calendar days, from the summaries alone.

    One row per column and date with trips: the count ``n`` of values picked up on ``last_date`` or the
    ``days - 1`` dates before it, and two of these values, ``q1`` and ``q3``, off by about 0.1 % in rank.
    """
    versions = _versions(read_ledger(spark, table).collect())
    if not versions:
        return spark.createDataFrame([], "last_date date, column_name string, n bigint, q1 double, q3 double")
    dates = spark.createDataFrame([(day,) for day in versions], "last_date date")
    summaries = _read_days(spark, f"{table}/summaries", versions).withColumn(DATE, F.col(DATE).cast("date"))
    spans = summaries.withColumn("last_date", F.explode(F.expr(f"transform(sequence(0, {days - 1}), i -> date_add({DATE}, i))")))
    # Every point weighs as much as its day has values; all weights of a span make POINTS times its count.
    span = Window.partitionBy("last_date", "column_name")
    points = spans.join(dates, "last_date").select("last_date", "column_name", "n", F.explode("points").alias("value")).select(
        "*", F.sum("n").over(span).alias("whole"), F.sum("n").over(span.orderBy("value")).alias("up_to")
    )
    quartile = lambda share: F.min(F.when(F.col("up_to") >= share * F.col("whole"), F.col("value")))
    return points.groupBy("last_date", "column_name").agg(
        F.expr(f"max(whole) div {POINTS}").alias("n"), quartile(0.25).alias("q1"), quartile(0.75).alias("q3")
    )


def weekly_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of every seven-day span of the data folder's standard silver, read off daily summaries."""
    table = f"{new_work_dir(spark, 'weekly-quartiles')}/table"
    add_delivery(spark, table, 1, files.read_trips(spark, table_path(data_dir, TRIPS)))
    return rolling_quartiles(spark, table)
