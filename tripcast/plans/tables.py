"""Where a data folder keeps its tables: one Parquet path per table name."""

from __future__ import annotations


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


TRIPS = "taxi_trips"
REQUESTS = "trip_requests"
PREDICTIONS = "eta_predictions"
PREDICTION_TRIPS = "prediction_trips"
