"""Streaming readers over Parquet folders that receive new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.sources import paths


def stream_parquet(spark: SparkSession, path: str, schema, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` as a stream, oldest first; ``path`` may also be a single file."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if paths.is_file(spark, path):
        # A file stream watches a folder; a single file is watched through its folder and name.
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)


def start(writer, interval: str | None = None):
    """Start a stream and return its handle: every ``interval`` (e.g. "1 minute") when given,
    otherwise only over what has arrived so far."""
    if interval:
        return writer.trigger(processingTime=interval).start()
    return writer.trigger(availableNow=True).start()


def run_until_caught_up(writer, *, timeout_s: float | None = None) -> None:
    """Start a stream that processes everything available now, in as many batches as it takes, then stops."""
    query = start(writer)
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
