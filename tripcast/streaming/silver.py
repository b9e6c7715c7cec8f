"""Standard silver as a stream: each raw trip is cleaned on its own and appended.

The cleaning is stateless, so late rows and odd pickup times need no
watermark and nothing is dropped for lateness. The Parquet file sink records
every committed batch in its own log, which together with the checkpoint makes
the appended table exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast import schema as S
from tripcast.operators import cleaning
from tripcast.plans.tables import TRIPS, table_path
from tripcast.sources import files
from tripcast.streaming.sources import run_until_caught_up, start, stream_parquet
from tripcast.workspace import new_work_dir


def standard_silver_stream(spark: SparkSession, source: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming plan: raw trips from ``source`` cleaned into standard silver rows."""
    raw = stream_parquet(spark, source, S.BRONZE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    return cleaning.standard_silver(raw)


def silver_writer(plan: DataFrame, target: str, checkpoint: str):
    """Append-mode Parquet sink for cleaned rows, exactly once through its checkpoint."""
    return (
        plan.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
        .outputMode("append")
    )


def start_silver_stream(spark: SparkSession, source: str, target: str, checkpoint: str, interval: str):
    """Run the cleaning continuously, one micro-batch every ``interval``; returns the query handle."""
    return start(silver_writer(standard_silver_stream(spark, source), target, checkpoint), interval)


def run_silver_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Clean whatever has arrived at ``source`` into ``target``; returns the appended table read back."""
    plan = standard_silver_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    run_until_caught_up(silver_writer(plan, target, checkpoint))
    return files.read_silver(spark, target)


def silver_standard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data folder's trips streamed through the standard cleaning into an appended silver table."""
    work = new_work_dir(spark, "silver-stream")
    return run_silver_stream(spark, table_path(data_dir, TRIPS), f"{work}/silver", f"{work}/checkpoint")
