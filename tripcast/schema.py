"""Column names, types and fixed lists shared by every job.

The trip columns follow the meter feed's bronze layout. Silver adds four derived
columns. The feature list is in the order the duration model is trained and
scored with; requests may carry the same fields in any order, so everything
selects by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Bronze trip columns after the feed's record id, in stored order.
TRIP_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]

KEY = "trip_id"
BRONZE_COLUMNS = [KEY, *TRIP_COLUMNS]
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Columns that cleaning appends to the bronze ones.
DERIVED_COLUMNS = ["duration_minutes", "pickuphour", "dayof_week", "month"]
SILVER_COLUMNS = [*BRONZE_COLUMNS, *DERIVED_COLUMNS]

# Defaults that the strict (notebook) cleaning puts in place of missing meter details.
FILL_DEFAULTS = {
    "passenger_count": 1,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "congestion_surcharge": 0,
    "Airport_fee": 0,
}

# Longest trip distance, in miles, that cleaning accepts.
MAX_DISTANCE = 200.0

# The eighteen numeric columns that the profile (correlations) looks at, in order.
NUMERIC_COLUMNS = [
    "VendorID",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
    "duration_minutes",
]

# Columns trimmed by the interquartile outlier passes, in pass order.
OUTLIER_COLUMNS = ["trip_distance", "fare_amount", "total_amount", "duration_minutes"]

# Model features, in model order, and the label.
FEATURES = [
    "pickuphour",
    "dayof_week",
    "month",
    "congestion_surcharge",
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "cbd_congestion_fee",
    "total_amount",
]
LABEL = "duration_minutes"
PREDICTION = "predicted_duration"

# Fields of a prediction request, in the order the request declares them.
REQUEST_INT_FIELDS = ["pickuphour", "dayof_week", "month", "PULocationID", "DOLocationID"]
REQUEST_DOUBLE_FIELDS = ["trip_distance", "congestion_surcharge", "cbd_congestion_fee", "total_amount"]
REQUEST_FIELDS = [
    "pickuphour",
    "dayof_week",
    "month",
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "congestion_surcharge",
    "cbd_congestion_fee",
    "total_amount",
]

# The prediction log's columns, in stored order.
LOG_COLUMNS = ["id", *REQUEST_FIELDS, "predicted_duration", "model_version", "created_at"]
MODEL_VERSION = "v1"
MODEL_VERSION_MAX_LENGTH = 20

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
    ]
)

SILVER_SCHEMA = T.StructType(
    [
        *BRONZE_SCHEMA.fields,
        T.StructField("duration_minutes", T.DoubleType()),
        T.StructField("pickuphour", T.IntegerType()),
        T.StructField("dayof_week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("pickuphour", T.IntegerType()),
        T.StructField("dayof_week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("predicted_duration", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
