"""The append-only prediction log as a Parquet folder.

Batch runs append files to the folder; each streaming micro-batch writes its
own sub-folder named after the stream and batch, replaced if the batch is
retried, so a retry never doubles rows. Readers look into sub-folders too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import schema as S
from tripcast.sources import paths


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Every logged prediction, in the log's column order."""
    return (
        spark.read.schema(S.LOG_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(path)
        .select(*S.LOG_COLUMNS)
    )


def next_id(spark: SparkSession, path: str) -> int:
    """One more than the largest logged id (1 for an empty or missing log)."""
    if not paths.exists(spark, path):
        return 1
    top = read_log(spark, path).agg(F.max("id")).first()[0]
    return 1 if top is None else int(top) + 1


def append_log(records: DataFrame, path: str) -> None:
    """Add ``records`` to the log without touching earlier rows."""
    records.select(*S.LOG_COLUMNS).write.mode("append").parquet(path)


def write_log_batch(records: DataFrame, path: str, tag: str) -> None:
    """Write one micro-batch of records to its own sub-folder; a retried batch replaces its own rows only."""
    records.select(*S.LOG_COLUMNS).write.mode("overwrite").parquet(f"{path}/{tag}")


def create_log_table(spark: SparkSession, name: str, path: str) -> None:
    """Register the log folder as a catalog table if no table of that name exists."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in S.LOG_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'"
    )


def create_silver_table(spark: SparkSession, name: str, path: str) -> None:
    """Register a typed silver table at ``path`` if no table of that name exists."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in S.SILVER_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{path}'")


def ensure_tables(spark: SparkSession, silver_name: str, silver_path: str, log_name: str, log_path: str) -> None:
    """Create the typed silver and prediction-log tables if absent; existing tables are left alone."""
    create_silver_table(spark, silver_name, silver_path)
    create_log_table(spark, log_name, log_path)
