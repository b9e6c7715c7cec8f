"""Row selection: keyed samples and splits, Bernoulli samples, ordered caps and previews.

Keyed selection hashes a seed and the row's key, so it does not depend on
partitioning or file layout and rows with the same key stay together. The
ordered cap finds its cut-off key by exact selection and then filters, so the
capped rows never funnel through one task; only rows tied on the cut-off key
are ordered by the remaining columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast import schema as S
from tripcast.functions.hashing import hash_below
from tripcast.operators import quantiles


def sample_by_key(df: DataFrame, fraction: float = 0.1, seed: int = 42, key: str = S.KEY) -> DataFrame:
    """Rows whose seeded key hash falls in the first ``fraction`` of the hash space."""
    return df.where(hash_below(key, seed, fraction))


def bernoulli_sample(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (no replacement); varies with partitioning."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def split_by_key(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, key: str = S.KEY) -> DataFrame:
    """Add ``is_test``: true for rows whose seeded key hash falls in the first ``test_fraction``."""
    return df.withColumn("is_test", hash_below(key, seed, test_fraction))


def total_order(df: DataFrame, first: str = S.KEY) -> list:
    """Sort keys: ``first``, then every other column in schema order, ascending with nulls first."""
    return [F.col(first).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in df.columns if c != first]


def preview(df: DataFrame, n: int = 5, order_key: str = S.KEY, columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in total order, with the chosen ``columns`` in their order (by default all)."""
    first = df.orderBy(*total_order(df, order_key)).limit(n)
    return first if columns is None else first.select(*columns)


def schema_rows(df: DataFrame) -> DataFrame:
    """The stored schema as data: column name, type and nullability, in column order."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def cap_rows(df: DataFrame, n: int, order_key: str = S.KEY) -> DataFrame:
    """The first ``n`` rows in total order (all rows if fewer), as a distributed filter.

    The ``n``-th smallest ``order_key`` is found by exact selection; rows below it
    are kept by a filter and only rows tied on it are sorted by the other columns.
    Null keys sort first.
    """
    key = F.col(order_key)
    counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count(key).alias("keys")).first()
    rows, keys = int(counts["rows"]), int(counts["keys"])
    nulls = rows - keys
    if n >= rows:
        return df
    order = total_order(df, order_key)
    if n <= nulls:
        return df.where(key.isNull()).orderBy(*order).limit(n)
    wanted = n - nulls
    _, _, (cutoff,) = quantiles.ranked_values(df, order_key, lambda _n, _m: [wanted])
    if isinstance(df.schema[order_key].dataType, (T.DoubleType, T.FloatType)) and cutoff != cutoff:
        raise ValueError("cannot cap rows on a NaN key")
    below = df.where(key < F.lit(cutoff))
    taken = below.count() + nulls
    ties = df.where(key == F.lit(cutoff)).orderBy(*order).limit(n - taken)
    return df.where(key.isNull() | (key < F.lit(cutoff))).unionByName(ties)
