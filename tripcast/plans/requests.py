"""Jobs over the raw prediction requests of a data folder.

Parsed requests are written once to a stage table before they are split into
valid rows and rejects. Filtering the parse directly would let Spark push the
filter below the parse and expand it there, repeating the JSON parse inside the
filter for every field it tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators import requests
from tripcast.plans.tables import REQUESTS, table_path
from tripcast.sources.requests import read_requests
from tripcast.workspace import new_work_dir


def raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw prediction requests of the data folder, as stored."""
    return read_requests(spark, table_path(data_dir, REQUESTS))


def staged_parse(spark: SparkSession, request_rows: DataFrame, path: str) -> DataFrame:
    """Parse ``request_rows`` once into the stage table ``path`` and read it back."""
    requests.parse_requests(request_rows).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request line, raw text kept, marked by whether it holds one JSON object."""
    return requests.scan_requests(raw_requests(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request line parsed and typed, marked valid when all nine fields are usable numbers."""
    return requests.validate_requests(raw_requests(spark, data_dir))


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request lines that fail validation, raw text kept, with the reason."""
    parsed = staged_parse(spark, raw_requests(spark, data_dir), f"{new_work_dir(spark, 'request-rejects')}/parsed")
    return requests.request_rejects(parsed)
