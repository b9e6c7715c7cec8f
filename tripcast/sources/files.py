"""Parquet and JSON-records readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripcast.sources import paths


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Raw trips with the schema stored in the Parquet footers; nothing is cast or cleaned."""
    return spark.read.parquet(path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """A silver folder of any number of part files, read lazily and never collected."""
    return spark.read.parquet(path)


def write_parquet(
    df: DataFrame, path: str, *, files: int | None = None, source: str | None = None, counted: Observation | None = None
) -> None:
    """Replace the folder ``path`` with ``df``.

    ``files=1`` asks for a single data file; it funnels the last stage through one
    task, so it is meant for small outputs. ``source`` is the path the data was
    read from: a target that overlaps it is refused, because overwriting a folder
    that is being read deletes the input before the job has read it. ``counted``
    receives ``rows``, the number of rows written, without another scan.
    """
    spark = df.sparkSession
    if source is not None and paths.overlaps(spark, source, path):
        raise ValueError(f"target {path} overlaps source {source}")
    out = df.repartition(files) if files is not None else df
    if counted is not None:
        out = out.observe(counted, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").parquet(path)


def write_json(df: DataFrame, path: str) -> None:
    """Replace ``path`` with one JSON object per row, every field named as its column (nulls written)."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    """JSON records read back with an explicit schema, so types survive the round trip."""
    return spark.read.schema(schema).json(path)
