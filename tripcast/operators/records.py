"""Rows of the prediction log.

Log ids continue from the log's largest id without gaps: a first pass counts the
rows of each partition, and each row's id is its partition's offset plus its place
there, without a global sort or a single-task numbering step. The creation time is fixed once per run as
UTC wall-clock time without zone, so retried tasks write the same value.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast import schema as S
from tripcast.functions.numbers import number_array


def utc_now() -> dt.datetime:
    """Current UTC wall-clock time, without zone, to microseconds."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def row_numbers(df: DataFrame) -> Column:
    """Numbers from 0 without gaps for the rows of ``df``, to be selected directly from it.

    ``df`` is planned twice and must be split alike both times: a stored or cached table, or
    filters and projections of one, not the result of a shuffle.
    """
    partition = F.spark_partition_id()
    sizes = {r["p"]: r["count"] for r in df.groupBy(partition.alias("p")).count().collect()}
    starts = accumulate((sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0)
    place = F.monotonically_increasing_id() - F.shiftleft(partition.cast("bigint"), 33)
    return F.get(number_array(starts, "bigint"), partition) + place


def prediction_records(
    df: DataFrame,
    *,
    first_id: int,
    version: str = S.MODEL_VERSION,
    now: dt.datetime | None = None,
    prediction: str = S.PREDICTION,
    keep: tuple = (),
) -> DataFrame:
    """Log rows for scored requests: id, the nine fields, prediction, model version, creation time.

    ``df`` must meet the terms of :func:`row_numbers`. Columns named in ``keep`` (such as the caller's request id) are carried in front.
    """
    if len(version) > S.MODEL_VERSION_MAX_LENGTH:
        raise ValueError(f"model version is limited to {S.MODEL_VERSION_MAX_LENGTH} characters")
    created = now or utc_now()
    return df.select(
        *keep,
        (F.lit(int(first_id)) + row_numbers(df)).alias("id"),
        *[F.col(c) for c in S.REQUEST_FIELDS],
        F.col(prediction).cast("double").alias("predicted_duration"),
        F.lit(version).alias("model_version"),
        F.lit(created.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz").alias("created_at"),
    )
