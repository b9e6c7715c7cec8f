"""Batch scoring: validate raw requests, estimate durations, log every scored request.

The model is loaded once per run. Requests are parsed once into a stage
table, from which the valid rows and the rejects are split. Scored requests are written once to a
responses folder with their log ids and creation time; the log append and the
returned estimates both read that folder, so inference runs once and a
retried task cannot hand out different ids. Invalid requests go, with their
raw body and reason, to a rejects folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import schema as S
from tripcast.operators import model, records, requests
from tripcast.plans.requests import staged_parse
from tripcast.plans.silver import DatabaseTarget
from tripcast.sources import log_database, prediction_log
from tripcast.workspace import new_work_dir

RESPONSE_COLUMNS = ["request_id", *S.REQUEST_FIELDS, "estimated_duration"]


def estimate(fitted: PipelineModel, valid: DataFrame) -> DataFrame:
    """Valid requests with ``estimated_duration``, the model's minutes, neither rounded nor clamped."""
    return model.predict(fitted, valid, "estimated_duration")


def scored_records(
    fitted: PipelineModel, parsed: DataFrame, first_id: int, version: str, now: dt.datetime
) -> DataFrame:
    """Log rows of the valid requests in ``parsed``, with the request id kept in front."""
    scored = estimate(fitted, requests.valid_requests(parsed))
    return records.prediction_records(
        scored, first_id=first_id, version=version, now=now, prediction="estimated_duration", keep=("request_id",)
    )


def responses_of(stamped: DataFrame) -> DataFrame:
    return stamped.select(
        "request_id", *S.REQUEST_FIELDS, F.col("predicted_duration").alias("estimated_duration")
    )


def score_batch(
    spark: SparkSession,
    request_rows: DataFrame,
    model_path: str,
    log_path: str,
    rejects_path: str,
    responses_path: str,
    *,
    version: str = S.MODEL_VERSION,
    now: dt.datetime | None = None,
    stage_path: str | None = None,
) -> DataFrame:
    """Score ``request_rows``; append to the log and the rejects; return one estimate per valid request.

    The parsed requests are staged at ``stage_path`` (a fresh work folder by default).
    """
    fitted = model.load_model(model_path)
    stage_path = stage_path or f"{new_work_dir(spark, 'score-batch')}/parsed"
    parsed = staged_parse(spark, request_rows, stage_path)
    stamped = scored_records(fitted, parsed, prediction_log.next_id(spark, log_path), version, now or records.utc_now())
    stamped.write.mode("overwrite").parquet(responses_path)
    written = spark.read.parquet(responses_path)
    prediction_log.append_log(written, log_path)
    requests.request_rejects(parsed).write.mode("append").parquet(rejects_path)
    return responses_of(written)


def score_to_database(
    spark: SparkSession,
    request_rows: DataFrame,
    model_path: str,
    log: DatabaseTarget,
    rejects_path: str,
    responses_path: str,
    *,
    version: str = S.MODEL_VERSION,
    now: dt.datetime | None = None,
) -> DataFrame:
    """:func:`score_batch` with a database table as the log, which gets all scored requests or none.

    Rejects are written once the log has the others. The responses folder keeps each request's place in the run, not its log id.
    """
    fitted = model.load_model(model_path)
    parsed = staged_parse(spark, request_rows, f"{new_work_dir(spark, 'score-to-database')}/parsed")
    scored_records(fitted, parsed, 1, version, now or records.utc_now()).write.mode("overwrite").parquet(responses_path)
    written = spark.read.parquet(responses_path)
    log_database.append_log(written, log.url, log.table, **dict(log.options))
    requests.request_rejects(parsed).write.mode("append").parquet(rejects_path)
    return responses_of(written)
