"""Helpers shared by the tests: DuckDB reference runs, row canonicalisation, hand-built trips."""

import datetime as dt

import duckdb

from tripcast import schema as S


def duck(sql: str, data_dir: str) -> list:
    con = duckdb.connect()
    for name in ["taxi_trips", "trip_requests", "eta_predictions", "prediction_trips"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con.execute(sql).fetchall()


def canonical(rows, places: int = 6) -> list:
    """Rows as sorted tuples with floats rounded and NaN made comparable."""

    def norm(v):
        if isinstance(v, float):
            return "nan" if v != v else round(v, places)
        return v

    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def trip(pickup, dropoff, distance=5.5, passengers=1, trip_id=1, **overrides):
    """One bronze trip row (a dict) with valid constants for the columns a test does not care about."""
    row = {
        "trip_id": trip_id,
        "VendorID": 2,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "passenger_count": passengers,
        "trip_distance": distance,
        "RatecodeID": 1,
        "store_and_fwd_flag": "N",
        "PULocationID": 161,
        "DOLocationID": 236,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 1.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 17.0,
        "congestion_surcharge": 2.5,
        "Airport_fee": 0.0,
        "cbd_congestion_fee": 0.75,
    }
    row.update(overrides)
    return row


def trips_df(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in S.BRONZE_COLUMNS) for r in rows], S.BRONZE_SCHEMA)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
