"""Running totals over ordered values, and what follows from them, for any number of groups at once.

Medians and distribution gaps need every group's values in order. Sorting a group in one task would
leave one task with the most frequent group. Here equal values of a group are first
counted together, and the different values are dealt into ranges of (group, value), so that a large group
spans many tasks. Each range adds up its own values and starts from the totals of the group's ranges
before it. The ranges are written down once, since both steps must see the same ones.

Nulls and NaN are ordinary values: nulls sort first and NaN last, each equal to itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = "value_range"


def running_totals(
    rows: DataFrame, keys: Sequence[str], value: str, sums: Mapping[str, Column], path: str
) -> DataFrame:
    """One row per group and different ``value``, with each of ``sums`` for that value alone.

    Beside it stand ``up_to_<name>``, the sum over all values up to this one, and ``all_<name>``, that of the
    group. ``sums`` maps names to aggregates that can be added up, such as counts. ``path`` is a fresh
    folder for the ranges.
    """
    order = [*keys, value]
    counted = rows.groupBy(*order).agg(*[total.alias(name) for name, total in sums.items()])
    counted.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id()).write.parquet(path)
    ranges = rows.sparkSession.read.parquet(path)
    group = Window.partitionBy(*keys)
    before = group.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(RANGE, *keys).agg(*[F.sum(name).alias(name) for name in sums]).select(
        *[F.col(key).alias(f"start_{key}") for key in (RANGE, *keys)],
        *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"before_{name}") for name in sums],
        *[F.sum(name).over(group).alias(f"all_{name}") for name in sums],
    )
    same = F.lit(True)
    for key in (RANGE, *keys):
        same = same & F.col(key).eqNullSafe(F.col(f"start_{key}"))
    within = Window.partitionBy(RANGE, *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranges.select("*", *[F.sum(name).over(within).alias(f"within_{name}") for name in sums])
    return summed.join(starts, same).select(
        *order, *sums, *[(F.col(f"before_{name}") + F.col(f"within_{name}")).alias(f"up_to_{name}") for name in sums],
        *[f"all_{name}" for name in sums],
    )


def median(value: str, count: str) -> Column:
    """Aggregate over :func:`running_totals` rows of a group: the exact median of ``value``.

    ``count`` names the sum that counts rows. With an even count it is the mean of the two middle values.
    """
    size = F.col(f"all_{count}")
    at = lambda position: F.min(F.when(F.col(f"up_to_{count}") >= position, F.col(value)))
    return (at(F.floor((size + 1) / 2)) + at(F.floor(size / 2) + 1)) / 2
