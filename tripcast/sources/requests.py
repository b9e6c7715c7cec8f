"""Raw prediction requests: from a table of request rows or from JSON-lines text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Request rows (``request_id, received_at, body``) stored as Parquet."""
    return spark.read.parquet(path).select("request_id", "received_at", "body")


def read_request_lines(spark: SparkSession, path: str) -> DataFrame:
    """One request per text line of JSON-lines files; the line, as read, is the body.

    Lines carry no id or receive time of their own, so ``request_id`` is Spark's
    increasing id (unique, not dense) and ``received_at`` is the time of reading.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("request_id"),
        F.localtimestamp().alias("received_at"),
        F.col("value").alias("body"),
    )
