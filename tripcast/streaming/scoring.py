"""Scoring as a stream: each arriving request is validated, scored and logged.

No state spans rows. Each micro-batch is scored once (the batch is cached for
its two outputs) and written to sub-folders of the log, the rejects and the
responses, named after the stream, the id that Spark keeps in the stream's
checkpoint, and the batch. A batch that is retried after a failure replaces its
own sub-folders, and a stream with another checkpoint never touches them, so no
row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import schema as S
from tripcast.operators import model, records, requests
from tripcast.plans.scoring import responses_of, scored_records
from tripcast.sources import prediction_log
from tripcast.streaming.sources import run_until_caught_up, start, stream_parquet


def scoring_writer(
    spark: SparkSession,
    source: str,
    model_path: str,
    log_path: str,
    rejects_path: str,
    responses_path: str,
    checkpoint: str,
    *,
    stream_name: str = "scoring",
    version: str = S.MODEL_VERSION,
    max_files_per_trigger: int | None = None,
):
    """The stream that scores arriving requests into the log, the rejects and the responses."""
    fitted = model.load_model(model_path)
    raw = stream_parquet(spark, source, S.REQUEST_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    # The log is scanned for its largest id once per start; later batches continue from
    # the largest id the previous batch wrote, so no batch rescans the growing log.
    counter = {"next": prediction_log.next_id(spark, log_path)}

    def score(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not query_id:
            raise RuntimeError("the stream's id is not known, so its output folders can not be named safely")
        tag = f"{stream_name}-{query_id}-{batch_id:012d}"
        parsed = requests.parse_requests(batch).persist()
        try:
            now = records.utc_now()
            stamped = scored_records(fitted, parsed, counter["next"], version, now)
            stamped.write.mode("overwrite").parquet(f"{responses_path}/{tag}")
            written = spark.read.parquet(f"{responses_path}/{tag}")
            top = written.agg(F.max("id")).first()[0]
            prediction_log.write_log_batch(written, log_path, tag)
            if top is not None:
                counter["next"] = int(top) + 1
            requests.request_rejects(parsed).write.mode("overwrite").parquet(f"{rejects_path}/{tag}")
        finally:
            parsed.unpersist()

    return raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(score)


def start_scoring_stream(spark: SparkSession, *args, interval: str, **kwargs):
    """Score requests continuously, one micro-batch every ``interval``; returns the query handle.

    Takes the arguments of :func:`scoring_writer`.
    """
    return start(scoring_writer(spark, *args, **kwargs), interval)


def run_scoring_stream(
    spark: SparkSession,
    source: str,
    model_path: str,
    log_path: str,
    rejects_path: str,
    responses_path: str,
    checkpoint: str,
    **options,
) -> DataFrame:
    """Score every request that has arrived at ``source``; returns all responses written so far.

    ``options`` are those of :func:`scoring_writer` (stream name, model version, files per batch).
    """
    writer = scoring_writer(
        spark, source, model_path, log_path, rejects_path, responses_path, checkpoint, **options
    )
    run_until_caught_up(writer)
    return responses_of(spark.read.option("recursiveFileLookup", "true").parquet(responses_path))
