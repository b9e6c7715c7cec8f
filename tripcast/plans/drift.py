"""Monitoring jobs: do served requests still look like training trips, and are the predictions still right?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast import schema as S
from tripcast.operators import drift, features
from tripcast.plans.silver import STANDARD_SILVER_SQL, standard_silver_of
from tripcast.plans.tables import PREDICTION_TRIPS, PREDICTIONS, table_path
from tripcast.workspace import new_work_dir


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the logged requests differ from the training trips, for each model feature."""
    train = features.select_features(standard_silver_of(spark, data_dir))
    served = spark.read.parquet(table_path(data_dir, PREDICTIONS))
    return drift.feature_drift(train, served, f"{new_work_dir(spark, 'feature-drift')}/values")


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions against the real durations of their trips, per model version and pickup hour."""
    tables = (spark.read.parquet(table_path(data_dir, name)) for name in (PREDICTIONS, PREDICTION_TRIPS))
    return drift.prediction_drift(
        *tables, standard_silver_of(spark, data_dir), f"{new_work_dir(spark, 'prediction-drift')}/errors"
    )


_TRAINING_SQL = f"""
SELECT {", ".join(f"{name}::DOUBLE AS {name}" for name in S.FEATURES)} FROM (
  SELECT * REPLACE (coalesce(congestion_surcharge, 0.0) AS congestion_surcharge) FROM ({STANDARD_SILVER_SQL}) s
) f WHERE {" AND ".join(f"isfinite({name}::DOUBLE)" for name in (*S.FEATURES, S.LABEL))}
"""

# The drift of every feature as DuckDB SQL over ``taxi_trips`` and ``eta_predictions``.
FEATURE_DRIFT_SQL = f"""
WITH t AS (UNPIVOT ({_TRAINING_SQL}) ON {", ".join(S.FEATURES)} INTO NAME feature VALUE v),
s AS (UNPIVOT (SELECT {", ".join(f"{name}::DOUBLE AS {name}" for name in S.FEATURES)} FROM eta_predictions)
      ON {", ".join(S.FEATURES)} INTO NAME feature VALUE v),
c AS (SELECT feature, v, sum(a) AS a, sum(b) AS b
      FROM (SELECT feature, v, 1 AS a, 0 AS b FROM t UNION ALL SELECT feature, v, 0, 1 FROM s) GROUP BY ALL),
r AS (SELECT feature, sum(a) OVER w / sum(a) OVER (PARTITION BY feature) AS x, sum(b) OVER w / sum(b) OVER (PARTITION BY feature) AS y
      FROM c WINDOW w AS (PARTITION BY feature ORDER BY v)),
g AS (SELECT feature, max(abs(x - y)) AS gap FROM r GROUP BY feature),
m AS (SELECT feature, avg(v) AS train_mean, min(v) AS lo, max(v) AS hi FROM t GROUP BY feature)
SELECT feature, any_value(train_mean) AS train_mean, avg(v) FILTER (isfinite(v)) AS served_mean, any_value(gap) AS gap,
       count(*) FILTER (v < lo OR v > hi OR isnan(v)) / count(*) AS outside_share
FROM s JOIN m USING (feature) JOIN g USING (feature) GROUP BY feature
"""

# The errors on real trips as DuckDB SQL over ``eta_predictions``, ``prediction_trips`` and ``taxi_trips``.
PREDICTION_DRIFT_SQL = f"""
WITH c AS (
  SELECT DISTINCT id, trip_id, duration_minutes AS y, predicted_duration AS p, model_version, eta_predictions.pickuphour
  FROM prediction_trips JOIN eta_predictions ON id = prediction_id JOIN ({STANDARD_SILVER_SQL}) s USING (trip_id)
  WHERE isfinite(predicted_duration)
)
SELECT model_version, pickuphour, count(*) AS compared, avg(p) AS avg_predicted, avg(y) AS avg_actual,
       avg(abs(p - y)) AS mae, quantile_cont(p - y, 0.5) AS median_error
FROM c GROUP BY ALL
"""
