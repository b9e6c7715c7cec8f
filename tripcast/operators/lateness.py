"""Which trips arrive late: stored after a trip with a later pickup.

Stored order is the order of rows in a file, and of files by name. It is cut into blocks of rows;
only each block's latest pickup crosses blocks, so no task sees more than one block in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast import schema as S

BLOCK_ROWS = 1_000_000


def late_trips(stored: DataFrame) -> DataFrame:
    """One row of total_trips, late_trips and late_share for ``stored``, read straight from files."""
    rows = stored.select(
        F.col(S.PICKUP).alias("pickup"),
        F.col("_metadata.file_path").alias("file"),
        F.expr("_metadata.row_index").alias("place"),
    ).withColumn("block", F.floor(F.col("place") / BLOCK_ROWS))
    # One row per block of a million trips: a running maximum over these few rows.
    blocks = rows.groupBy("file", "block").agg(F.max("pickup").alias("latest"))
    earlier = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("file", "block", F.max("latest").over(earlier).alias("before_block"))
    inside = Window.partitionBy("file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    judged = rows.withColumn("before_row", F.max("pickup").over(inside)).join(before, ["file", "block"])
    late = F.col("pickup") < F.greatest("before_row", "before_block")
    counts = judged.agg(F.count("*").alias("total_trips"), F.count_if(late).alias("late_trips"))
    return counts.withColumn("late_share", F.try_divide("late_trips", "total_trips"))
