"""The two reports kept current while raw trips stream in.

Each report is a streaming aggregation keyed by pickup hour or payment type.
Its state holds one running (sum, count) per key, so it stays a few dozen
rows however long the stream runs, and no watermark is needed: late rows are
counted like any other. After each batch the complete, updated report
replaces the published copy; a retried batch publishes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import reports
from tripcast.plans.tables import TRIPS, table_path
from tripcast.streaming.silver import standard_silver_stream
from tripcast.streaming.sources import run_until_caught_up, start
from tripcast.workspace import new_work_dir

REPORTS = {
    "hourly": ("pickuphour", reports.HOURLY_SCHEMA),
    "payment": ("payment_type", reports.PAYMENT_SCHEMA),
}


def running_report(silver: DataFrame, kind: str) -> DataFrame:
    """The streaming aggregate behind a report, over every row seen so far."""
    durations = reports.positive_durations(silver)
    if kind == "hourly":
        return durations.groupBy("pickuphour").agg(F.avg("duration_minutes").alias("avgduration"))
    if kind == "payment":
        return durations.groupBy("payment_type").agg(
            F.count(F.lit(1)).alias("total_trips"), F.avg("duration_minutes").alias("avg_duration")
        )
    raise ValueError(f"unknown report {kind!r}")


def report_writer(
    spark: SparkSession,
    source: str,
    kind: str,
    target: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
):
    """The stream that republishes report ``kind`` at ``target`` after every micro-batch."""
    _, schema = REPORTS[kind]
    plan = running_report(standard_silver_stream(spark, source, max_files_per_trigger=max_files_per_trigger), kind)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(*schema.fieldNames()).write.mode("overwrite").parquet(target)

    return plan.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)


def read_report(spark: SparkSession, kind: str, target: str) -> DataFrame:
    """The published report, ordered by its key."""
    key, schema = REPORTS[kind]
    return reports.order_report(spark.read.schema(schema).parquet(target), key)


def start_report_stream(spark: SparkSession, source: str, kind: str, target: str, checkpoint: str, interval: str):
    """Keep report ``kind`` current, one micro-batch every ``interval``; returns the query handle."""
    return start(report_writer(spark, source, kind, target, checkpoint), interval)


def run_report_stream(
    spark: SparkSession,
    source: str,
    kind: str,
    target: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the published report at ``target`` up to date with everything at ``source``."""
    run_until_caught_up(report_writer(spark, source, kind, target, checkpoint, max_files_per_trigger=max_files_per_trigger))
    return read_report(spark, kind, target)


def avg_duration_by_hour_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly report maintained by a stream over the data folder's trips."""
    work = new_work_dir(spark, "hourly-stream")
    return run_report_stream(spark, table_path(data_dir, TRIPS), "hourly", f"{work}/report", f"{work}/checkpoint")


def payment_analysis_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment report maintained by a stream over the data folder's trips."""
    work = new_work_dir(spark, "payment-stream")
    return run_report_stream(spark, table_path(data_dir, TRIPS), "payment", f"{work}/report", f"{work}/checkpoint")
