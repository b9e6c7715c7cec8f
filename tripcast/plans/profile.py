"""Profile jobs over deduplicated strict trips and over standard silver.

Each job stages its input once in a fresh work folder so that multi-pass
statistics (exact quartiles need a few passes) rescan columnar files instead
of recomputing the cleaning and its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast import schema as S
from tripcast.operators import outliers, profiling, quantiles, sampling
from tripcast.plans.silver import STANDARD_SILVER_SQL, standard_silver_of
from tripcast.plans.strict import STRICT_DEDUPLICATED_SQL, deduplicated_strict, exact_chain_sql
from tripcast.sources import files
from tripcast.workspace import new_work_dir


def staged_standard_silver(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Standard silver written once to a fresh work folder and read back."""
    path = f"{new_work_dir(spark, name)}/silver"
    files.write_parquet(standard_silver_of(spark, data_dir), path)
    return files.read_silver(spark, path)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the profiled columns over deduplicated strict trips."""
    stage = deduplicated_strict(spark, data_dir, "correlation-matrix")
    return profiling.correlation_matrix(stage.rows)


def correlation_matrix_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same correlations over the seeded, keyed ten percent sample."""
    stage = deduplicated_strict(spark, data_dir, "correlation-matrix-sample", fraction=0.1)
    return profiling.correlation_matrix(stage.rows)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of the four outlier columns of deduplicated strict trips."""
    stage = deduplicated_strict(spark, data_dir, "boxplot-stats", columns=S.OUTLIER_COLUMNS)
    return profiling.boxplot_stats(stage.rows)


def boxplot_stats_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers over the seeded, keyed ten percent sample of deduplicated strict trips."""
    stage = deduplicated_strict(spark, data_dir, "boxplot-stats-sample", columns=S.OUTLIER_COLUMNS, fraction=0.1)
    return profiling.boxplot_stats(stage.rows)


def boxplot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values beyond the box-plot whiskers of deduplicated strict trips."""
    stage = deduplicated_strict(spark, data_dir, "boxplot-outliers", columns=S.OUTLIER_COLUMNS)
    return profiling.boxplot_outliers(stage.rows)


def sample_rows_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notebook's seeded ten percent Bernoulli sample of deduplicated strict trips."""
    stage = deduplicated_strict(spark, data_dir, "sample-rows-random")
    return sampling.bernoulli_sample(stage.rows, 0.1, 42)


QUARTILE_SCHEMA = "column_name string, q1 double, q3 double"


def _quartile_rows(df: DataFrame, relative_error: float) -> list:
    rows = []
    if relative_error:
        sketches = quantiles.approx_quantiles(df, S.OUTLIER_COLUMNS, [0.25, 0.75], relative_error)
        for column in S.OUTLIER_COLUMNS:
            if sketches[column] is not None:
                rows.append((column, float(sketches[column][0]), float(sketches[column][1])))
        return rows
    found = quantiles.discrete_quantiles_many(df, S.OUTLIER_COLUMNS, [0.25, 0.75])
    for column in S.OUTLIER_COLUMNS:
        q1, q3 = found[column]
        if q1 is not None:
            rows.append((column, float(q1), float(q3)))
    return rows


def quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles (1% rank error) of the outlier columns of standard silver, one pass."""
    silver = standard_silver_of(spark, data_dir)
    return spark.createDataFrame(_quartile_rows(silver, 0.01), QUARTILE_SCHEMA)


def quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of the outlier columns of standard silver."""
    silver = staged_standard_silver(spark, data_dir, "quartiles-exact")
    return spark.createDataFrame(_quartile_rows(silver, 0.0), QUARTILE_SCHEMA)


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard silver without interquartile outliers of trip distance (exact quartiles)."""
    silver = staged_standard_silver(spark, data_dir, "iqr-filter")
    kept, _ = outliers.remove_outliers(silver, ["trip_distance"], relative_error=0.0)
    return kept


def iqr_filter_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard silver after four sequential exact interquartile passes."""
    silver = staged_standard_silver(spark, data_dir, "iqr-filter-chain")
    kept, _ = outliers.remove_outliers(silver, S.OUTLIER_COLUMNS, relative_error=0.0)
    return kept


# Expected results as DuckDB SQL over the raw ``taxi_trips`` table, used by tests.
def correlation_sql(base_sql: str, columns=tuple(S.NUMERIC_COLUMNS)) -> str:
    """Pairwise correlations over ``base_sql``, pair-complete rows only, NaN for undefined mapped to null."""
    parts = []
    for a in columns:
        for b in columns:
            ok = f"{a} IS NOT NULL AND {b} IS NOT NULL AND NOT isnan({a}) AND NOT isnan({b})"
            if a == b:
                value = f"CASE WHEN count(*) FILTER (WHERE {ok}) >= 2 AND var_pop({a}) FILTER (WHERE {ok}) > 0 THEN 1.0 END"
            else:
                value = (
                    f"CASE WHEN count(*) FILTER (WHERE {ok}) >= 2 AND var_pop({a}) FILTER (WHERE {ok}) > 0 "
                    f"AND var_pop({b}) FILTER (WHERE {ok}) > 0 THEN corr({a}, {b}) FILTER (WHERE {ok}) END"
                )
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({value} AS DOUBLE) AS corr FROM base")
    return f"WITH base AS ({base_sql})\n" + "\nUNION ALL\n".join(parts)


def boxplot_sql(base_sql: str, columns=tuple(S.OUTLIER_COLUMNS), whis: float = 1.5) -> str:
    """Interpolated quartiles and whiskers per column over ``base_sql``."""
    parts = []
    for c in columns:
        parts.append(
            f"""SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
FROM (SELECT {c} AS v FROM base WHERE {c} IS NOT NULL AND NOT isnan({c})) x HAVING count(*) > 0"""
        )
    stats = "\nUNION ALL\n".join(parts)
    long = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {c} AS v FROM base WHERE {c} IS NOT NULL AND NOT isnan({c})" for c in columns
    )
    return f"""WITH base AS ({base_sql}), stats AS ({stats}), long AS ({long})
SELECT s.column_name, s.n, s.q1, s.median, s.q3,
       least(s.q1, min(l.v) FILTER (WHERE l.v >= s.q1 - {whis} * (s.q3 - s.q1))) AS whisker_low,
       greatest(s.q3, max(l.v) FILTER (WHERE l.v <= s.q3 + {whis} * (s.q3 - s.q1))) AS whisker_high
FROM stats s JOIN long l USING (column_name)
GROUP BY s.column_name, s.n, s.q1, s.median, s.q3"""


def boxplot_outliers_sql(base_sql: str, columns=tuple(S.OUTLIER_COLUMNS), whis: float = 1.5) -> str:
    """Values beyond the whiskers of :func:`boxplot_sql`."""
    long = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM base WHERE {c} IS NOT NULL AND NOT isnan({c})"
        for c in columns
    )
    return f"""WITH w AS ({boxplot_sql(base_sql, columns, whis)}), base AS ({base_sql}), long AS ({long})
SELECT l.column_name, l.value FROM long l JOIN w USING (column_name)
WHERE l.value < w.whisker_low OR l.value > w.whisker_high"""


def quartile_sql(base_sql: str, columns=tuple(S.OUTLIER_COLUMNS)) -> str:
    """Exact quartiles (positions ceil(n/4) and ceil(3n/4) from 1) per column over ``base_sql``."""
    parts = []
    for c in columns:
        parts.append(
            f"""SELECT '{c}' AS column_name,
       max(CASE WHEN rn = ceil(0.25 * n) THEN x END) AS q1, max(CASE WHEN rn = ceil(0.75 * n) THEN x END) AS q3
FROM (SELECT {c} AS x, row_number() OVER (ORDER BY {c}) AS rn, count(*) OVER () AS n
      FROM base WHERE {c} IS NOT NULL) r HAVING count(*) > 0"""
        )
    return f"WITH base AS ({base_sql})\n" + "\nUNION ALL\n".join(parts)


_KEYED_SAMPLE = "WHERE md5('42:' || CAST(trip_id AS VARCHAR)) < '1999999a'"
CORRELATION_SQL = correlation_sql(STRICT_DEDUPLICATED_SQL)
CORRELATION_SAMPLE_SQL = correlation_sql(f"SELECT * FROM ({STRICT_DEDUPLICATED_SQL}) d {_KEYED_SAMPLE}")
BOXPLOT_SQL = boxplot_sql(STRICT_DEDUPLICATED_SQL)
BOXPLOT_SAMPLE_SQL = boxplot_sql(f"SELECT * FROM ({STRICT_DEDUPLICATED_SQL}) d {_KEYED_SAMPLE}")
BOXPLOT_OUTLIERS_SQL = boxplot_outliers_sql(STRICT_DEDUPLICATED_SQL)
QUARTILES_EXACT_SQL = quartile_sql(STANDARD_SILVER_SQL)
IQR_FILTER_SQL = exact_chain_sql(STANDARD_SILVER_SQL, ["trip_distance"]) + "\nSELECT * FROM p1"
IQR_FILTER_CHAIN_SQL = exact_chain_sql(STANDARD_SILVER_SQL, S.OUTLIER_COLUMNS) + "\nSELECT * FROM p4"
