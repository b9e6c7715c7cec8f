"""The notebook's strict cleaning: fill, filter, deduplicate, four outlier passes, one file.

The deduplicated rows are written once to a stage table in the work folder,
each with the number of input copies it stands for. That single write
yields both counts the notebook prints (rows before and after removing
repeats), and every outlier pass then rescans only the stage's needed columns,
with the earlier fences pushed into the Parquet reader, instead of recomputing
the deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast import schema as S
from tripcast.operators import cleaning, outliers, sampling
from tripcast.plans.tables import TRIPS, table_path
from tripcast.sources import files
from tripcast.workspace import new_work_dir

COPIES = "copies"


@dataclass
class StrictStage:
    """Deduplicated strict trips written to ``path``, with the notebook's counts."""

    path: str
    rows: DataFrame  # the silver columns asked for
    rows_before: int
    rows_after: int


@dataclass
class StrictResult:
    stage: StrictStage
    silver: DataFrame
    passes: list = field(default_factory=list)
    rows_input: int | None = None


def write_strict_stage(
    spark: SparkSession, source: str, work: str, *, columns: Sequence[str] = S.SILVER_COLUMNS, fraction: float | None = None
) -> StrictStage:
    """Fill, filter and deduplicate ``source`` into ``work/deduplicated``, keeping copy counts.

    Only ``columns`` are written. ``fraction`` takes a keyed sample of the trips first: copies
    share their trip id, so it holds the same rows as a sample of the result.
    """
    trips = files.read_trips(spark, source)
    if fraction is not None:
        trips = sampling.sample_by_key(trips, fraction, 42)
    filtered = cleaning.strict_filtered(trips)
    # The derived columns are functions of the bronze ones, so grouping on the bronze
    # columns finds the same repeats; they are recomputed after the shuffle, which
    # then carries four columns fewer.
    grouped = (
        filtered.groupBy(*S.BRONZE_COLUMNS)
        .agg(F.count(F.lit(1)).alias(COPIES))
        .transform(cleaning.with_duration)
        .transform(cleaning.with_time_features)
        .select(*columns, COPIES)
    )
    path, counts = f"{work}/deduplicated", Observation()
    counted = grouped.observe(counts, F.sum(COPIES).alias("before"), F.count(F.lit(1)).alias("after"))
    files.write_parquet(counted, path, source=source)
    return StrictStage(
        path=path,
        rows=spark.read.parquet(path).select(*columns),
        rows_before=int(counts.get["before"] or 0),
        rows_after=int(counts.get["after"]),
    )


def build_strict_silver(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    relative_error: float = 0.01,
    work: str | None = None,
    files_out: int | None = 1,
) -> StrictResult:
    """Strict silver of ``source`` written to ``target`` (replaced), by default as one data file.

    ``relative_error`` is the quartiles' rank error; 0 gives exact quartiles and fully
    determined rows. ``files_out=None`` writes in parallel instead of one file.
    """
    work = work or new_work_dir(spark, "silver-strict")
    stage = write_strict_stage(spark, source, work)
    kept, passes = outliers.remove_outliers(
        stage.rows, S.OUTLIER_COLUMNS, relative_error=relative_error, count_kept=False
    )
    written = Observation()
    files.write_parquet(kept, target, files=files_out, source=source, counted=written)
    passes[-1] = replace(passes[-1], rows_out=written.get["rows"])
    return StrictResult(stage=stage, silver=files.read_silver(spark, target), passes=passes)


def silver_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict silver with sketch quartiles at 1% rank error, written as one file and read back."""
    work = new_work_dir(spark, "silver-strict")
    return build_strict_silver(spark, table_path(data_dir, TRIPS), f"{work}/silver", work=work).silver


def silver_strict_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict silver with exact quartiles, written as one file and read back."""
    work = new_work_dir(spark, "silver-strict-exact")
    return build_strict_silver(
        spark, table_path(data_dir, TRIPS), f"{work}/silver", work=work, relative_error=0.0
    ).silver


def deduplicated_strict(spark: SparkSession, data_dir: str, name: str, **options) -> StrictStage:
    """The deduplicated strict trips of a data folder, staged in a fresh work folder.

    ``options`` are those of :func:`write_strict_stage`.
    """
    return write_strict_stage(spark, table_path(data_dir, TRIPS), new_work_dir(spark, name), **options)


def duplicate_counts(filtered: DataFrame) -> DataFrame:
    """One row: rows before and after removing rows repeated in every column, and the difference.

    One shuffle: a grouping on all columns with copy counts (partial per task),
    then a global sum and count of the groups. Derived columns, being functions of
    the others, are left out of the grouping keys.
    """
    keys = [c for c in filtered.columns if c not in S.DERIVED_COLUMNS]
    groups = filtered.groupBy(*keys).agg(F.count(F.lit(1)).alias(COPIES))
    return groups.agg(
        F.coalesce(F.sum(COPIES), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    ).select("rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("duplicates_removed"))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after removing repeated strict rows, and how many were removed."""
    return duplicate_counts(cleaning.strict_filtered(files.read_trips(spark, table_path(data_dir, TRIPS))))


PASS_SCHEMA = T.StructType(
    [
        T.StructField("pass_no", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("q1", T.DoubleType()),
        T.StructField("q3", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_out", T.LongType()),
    ]
)


def _exact_passes(spark: SparkSession, data_dir: str, name: str):
    stage = deduplicated_strict(spark, data_dir, name)
    kept, passes = outliers.remove_outliers(stage.rows, S.OUTLIER_COLUMNS, relative_error=0.0)
    return stage, kept, passes


def _float(v):
    return None if v is None else float(v)


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, fences and row counts of each exact outlier pass of strict cleaning."""
    _, _, passes = _exact_passes(spark, data_dir, "outlier-fences")
    rows = [
        (p.pass_no, p.column_name, _float(p.q1), _float(p.q3), _float(p.lower), _float(p.upper), p.rows_in, p.rows_out)
        for p in passes
    ]
    return spark.createDataFrame(rows, PASS_SCHEMA)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after each stage of exact strict cleaning, as the notebook prints them."""
    rows_input = files.read_trips(spark, table_path(data_dir, TRIPS)).count()
    stage, _, passes = _exact_passes(spark, data_dir, "stage-counts")
    rows = [("input", rows_input), ("filtered", stage.rows_before), ("deduplicated", stage.rows_after)]
    rows += [(p.column_name, p.rows_out) for p in passes]
    return spark.createDataFrame(rows, "stage string, n_rows bigint")


# Expected results as DuckDB SQL over the raw ``taxi_trips`` table, used by
# tests to check the strict cleaning. They spell out the rank rule of exact
# quartiles (position ceil(p * n) from 1) rather than rely on an engine's own.
STRICT_FILTERED_SQL = """
SELECT * FROM (
  SELECT trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         coalesce(passenger_count, 1) AS passenger_count, trip_distance,
         coalesce(RatecodeID, 1) AS RatecodeID, coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag,
         PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount,
         CASE WHEN congestion_surcharge IS NULL OR isnan(congestion_surcharge) THEN 0.0
              ELSE congestion_surcharge END AS congestion_surcharge,
         CASE WHEN Airport_fee IS NULL OR isnan(Airport_fee) THEN 0.0 ELSE Airport_fee END AS Airport_fee,
         cbd_congestion_fee,
         (floor(epoch_us(tpep_dropoff_datetime) / 1e6)
          - floor(epoch_us(tpep_pickup_datetime) / 1e6)) / 60 AS duration_minutes,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickuphour,
         CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS dayof_week,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
  FROM taxi_trips
) s
WHERE duration_minutes > 0 AND trip_distance > 0 AND trip_distance <= 200 AND passenger_count > 0
"""

STRICT_DEDUPLICATED_SQL = f"SELECT DISTINCT * FROM ({STRICT_FILTERED_SQL}) f"


def exact_chain_sql(base_sql: str, columns, k: float = 1.5) -> str:
    """DuckDB SQL of sequential exact interquartile passes over ``base_sql``; CTEs p0..pN."""
    ctes = [f"p0 AS ({base_sql})"]
    for i, c in enumerate(columns, start=1):
        prev = f"p{i - 1}"
        ctes.append(
            f"""r{i} AS (SELECT {c} AS x, row_number() OVER (ORDER BY {c}) AS rn,
                          count(*) OVER () AS n FROM {prev} WHERE {c} IS NOT NULL AND NOT isnan({c})),
q{i} AS (SELECT max(CASE WHEN rn = ceil(0.25 * n) THEN x END) AS q1,
                max(CASE WHEN rn = ceil(0.75 * n) THEN x END) AS q3 FROM r{i}),
f{i} AS (SELECT q1, q3, q1 - {k} * (q3 - q1) AS lower, q3 + {k} * (q3 - q1) AS upper FROM q{i}),
p{i} AS (SELECT {prev}.* FROM {prev}, f{i} WHERE {c} >= f{i}.lower AND {c} <= f{i}.upper)"""
        )
    return "WITH " + ",\n".join(ctes)


STRICT_EXACT_SQL = exact_chain_sql(STRICT_DEDUPLICATED_SQL, S.OUTLIER_COLUMNS) + "\nSELECT * FROM p4"

DUPLICATE_REPORT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows_before,
       CAST((SELECT count(*) FROM ({STRICT_DEDUPLICATED_SQL}) d) AS BIGINT) AS rows_after,
       CAST(count(*) - (SELECT count(*) FROM ({STRICT_DEDUPLICATED_SQL}) d) AS BIGINT) AS duplicates_removed
FROM ({STRICT_FILTERED_SQL}) f
"""

OUTLIER_FENCES_SQL = exact_chain_sql(STRICT_DEDUPLICATED_SQL, S.OUTLIER_COLUMNS) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT CAST({i} AS INTEGER) AS pass_no, '{c}' AS column_name, q1, q3, lower, upper,
       (SELECT count(*) FROM p{i - 1}) AS rows_in, (SELECT count(*) FROM p{i}) AS rows_out FROM f{i}"""
    for i, c in enumerate(S.OUTLIER_COLUMNS, start=1)
)

STAGE_COUNTS_SQL = exact_chain_sql(STRICT_DEDUPLICATED_SQL, S.OUTLIER_COLUMNS) + f"""
SELECT 'input' AS stage, CAST(count(*) AS BIGINT) AS n_rows FROM taxi_trips
UNION ALL SELECT 'filtered', count(*) FROM ({STRICT_FILTERED_SQL}) f
UNION ALL SELECT 'deduplicated', count(*) FROM p0
""" + "\n".join(
    f"UNION ALL SELECT '{c}', count(*) FROM p{i}" for i, c in enumerate(S.OUTLIER_COLUMNS, start=1)
)
