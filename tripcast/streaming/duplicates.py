"""Drop repeated trips while they stream in, remembering each for a limited time only.

The stream's time is the time of arrival, so no trip is late, however odd its pickup time. A row is
remembered from its first arrival until the retention time has passed; then Spark removes it
from the state, whose size is that of the rows passed on within the retention time. The state
lies in the checkpoint and outlives restarts. For states beyond the executors' memory set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast import schema as S
from tripcast.plans.tables import TRIPS, table_path
from tripcast.sources import files
from tripcast.streaming.silver import silver_writer
from tripcast.streaming.sources import run_until_caught_up, start, stream_parquet
from tripcast.workspace import new_work_dir

RETENTION = dt.timedelta(days=7)
ARRIVAL, CONTENT = "arrived_at", "content"


def _content(df: DataFrame):
    """All columns in one value; adding 0 makes both zeros equal, as they are when compared."""
    floating = (T.DoubleType, T.FloatType)
    return F.struct(*[(F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, floating) else F.col(f.name)).alias(f.name) for f in df.schema.fields])


def first_copies(stream: DataFrame, retention: dt.timedelta = RETENTION) -> DataFrame:
    """Rows of ``stream`` that repeat no row passed on within ``retention`` in every column."""
    # Spark forgets a row once the watermark is the delay past its arrival, and the watermark is the
    # delay behind the clock. So half the retention time as delay makes the whole of it.
    delay = f"{int(retention.total_seconds() * 500)} milliseconds"
    seen = stream.withColumn(CONTENT, _content(stream)).withColumn(ARRIVAL, F.current_timestamp())
    return seen.withWatermark(ARRIVAL, delay).dropDuplicatesWithinWatermark([CONTENT]).select(*stream.columns)


def start_duplicate_filter(
    spark: SparkSession, source: str, target: str, checkpoint: str, interval: str, retention: dt.timedelta = RETENTION
):
    """Filter continuously, one micro-batch every ``interval``; returns the query handle."""
    return start(silver_writer(first_copies(stream_parquet(spark, source, S.BRONZE_SCHEMA), retention), target, checkpoint), interval)


def run_duplicate_filter(
    spark: SparkSession, source: str, target: str, checkpoint: str, retention: dt.timedelta = RETENTION
) -> DataFrame:
    """Pass on what has arrived at ``source`` since the last run, each row once; returns the appended table read back."""
    run_until_caught_up(silver_writer(first_copies(stream_parquet(spark, source, S.BRONZE_SCHEMA), retention), target, checkpoint))
    return files.read_trips(spark, target)


def distinct_trips_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data folder's raw trips streamed once each into an appended table."""
    work = new_work_dir(spark, "distinct-trips-stream")
    return run_duplicate_filter(spark, table_path(data_dir, TRIPS), f"{work}/trips", f"{work}/checkpoint")
