"""How far the model's use has moved from what it learnt: its inputs, and its errors on real trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast import schema as S
from tripcast.functions.numbers import finite
from tripcast.operators import running


def _values(df: DataFrame, side: str) -> DataFrame:
    """One row per row and model feature: its name, value and the side it comes from."""
    doubles = df.select(*[F.col(name).cast("double").alias(name) for name in S.FEATURES])
    return doubles.unpivot([], list(S.FEATURES), "feature", "value").withColumn("side", F.lit(side))


def feature_drift(train: DataFrame, served: DataFrame, path: str) -> DataFrame:
    """Per model feature the means of both sides, the largest gap between their distributions, and what lies outside.

    ``gap`` is the two-sample Kolmogorov-Smirnov distance: the largest difference between the shares of
    values up to any number. ``outside_share`` is the share of served values below the smallest or above the
    largest training value. NaN is above every number; means leave out what is not finite. Nulls are
    left out everywhere. With an empty side there is no gap. ``path`` is a fresh folder for the counted values.
    """
    both = _values(train, "train").unionByName(_values(served, "served")).where(F.col("value").isNotNull())
    counts = {side: F.count_if(F.col("side") == side) for side in ("train", "served")}
    totals = running.running_totals(both, ["feature"], "value", counts, path)
    value, share = F.col("value"), lambda side: F.try_divide(F.col(f"up_to_{side}"), F.col(f"all_{side}"))
    mean = lambda side: F.try_divide(F.sum(F.when(finite(value), value * F.col(side))), F.sum(F.when(finite(value), F.col(side))))
    # Nothing learnt yet at a value: below the smallest one. All learnt before it: above the largest one.
    below, above = F.col("up_to_train") == 0, F.col("up_to_train") - F.col("train") == F.col("all_train")
    return totals.groupBy("feature").agg(
        mean("train").alias("train_mean"),
        mean("served").alias("served_mean"),
        F.max(F.abs(share("train") - share("served"))).alias("gap"),
        F.try_divide(F.sum(F.when(below | above | F.isnan(value), F.col("served")).otherwise(0)), F.max("all_served")).alias("outside_share"),
    )


def prediction_drift(predictions: DataFrame, links: DataFrame, trips: DataFrame, path: str) -> DataFrame:
    """Per model version and logged pickup hour, logged predictions against the real durations of their trips.

    ``links`` name each prediction's trip. Every different combination of prediction, trip and real
    duration is one comparison, however often the link or the trip was sent. Links without a trip, or to
    a prediction or trip that does not exist, and predictions that are not finite give none. ``path`` is a
    fresh folder for the counted errors.
    """
    logged = predictions.where(finite(F.col("predicted_duration"))).select(
        F.col("id").alias("prediction_id"), "model_version", "pickuphour", "predicted_duration"
    )
    known = links.select("prediction_id", S.KEY).dropna().distinct().join(logged, "prediction_id")
    compared = known.join(trips.select(S.KEY, S.LABEL), S.KEY).where(F.col(S.LABEL).isNotNull()).distinct()
    predicted, real, group = F.col("predicted_duration"), F.col(S.LABEL), ["model_version", "pickuphour"]
    totals = running.running_totals(
        compared.withColumn("error", predicted - real), group, "error",
        {"compared": F.count(F.lit(1)), "predicted": F.sum(predicted), "actual": F.sum(real)}, path,
    )
    n = F.sum("compared")
    return totals.groupBy(*group).agg(
        n.alias("compared"),
        (F.sum("predicted") / n).alias("avg_predicted"),
        (F.sum("actual") / n).alias("avg_actual"),
        (F.sum(F.abs("error") * F.col("compared")) / n).alias("mae"),
        running.median("error", "compared").alias("median_error"),
    )
