import datetime as dt
import time

from tripdata import canonical, trip, trips_df, ts
from tripcast.operators.cleaning import deduplicate
from tripcast.streaming import duplicates
from tripcast.streaming.sources import stream_parquet
from tripcast import schema as S


def test_repeats_across_batches_and_restarts_appear_once(spark, scratch):
    start, end = ts("1999-01-01 08:00:00"), ts("2025-01-01 08:10:00")
    nan, zero = float("nan"), trip(end, end, trip_id=5, extra=0.0)
    rows = [trip(start, end), trip(end, end, passengers=None), trip(end, end, passengers=None, fare_amount=nan), zero]
    arrivals = [[*rows, rows[0]], [*rows, zero | {"extra": -0.0}, trip(end, end, passengers=2)], [trip(end, end, trip_id=9), *rows]]
    args = spark, f"{scratch}/landing/arrival*", f"{scratch}/trips", f"{scratch}/checkpoint"
    for i, arrival in enumerate(arrivals):
        trips_df(spark, arrival).coalesce(2).write.parquet(f"{scratch}/landing/arrival{i}")
        out = duplicates.run_duplicate_filter(*args)
    assert duplicates.run_duplicate_filter(*args).count() == out.count() == 6
    assert canonical(out.collect()) == canonical(deduplicate(trips_df(spark, sum(arrivals, []))).collect())


def test_rows_are_forgotten_after_the_retention_time(spark, scratch):
    at, sizes = ts("2025-01-01 08:00:00"), []
    plan = duplicates.first_copies(stream_parquet(spark, f"{scratch}/landing/arrival*", S.BRONZE_SCHEMA), dt.timedelta(seconds=4))
    trips_df(spark, [trip(at, at, trip_id=0)]).write.parquet(f"{scratch}/landing/arrival0")
    query = duplicates.start(duplicates.silver_writer(plan, f"{scratch}/trips", f"{scratch}/checkpoint"), "100 milliseconds")
    try:
        for i in range(1, 6):
            trips_df(spark, [trip(at, at, trip_id=0), *(trip(at, at, trip_id=i * 100 + j) for j in range(50))]).coalesce(1).write.parquet(
                f"{scratch}/landing/arrival{i}")
            query.processAllAvailable()
            sizes.append(query.lastProgress.stateOperators[0].numRowsTotal)
            time.sleep(3)
    finally:
        query.stop()
    assert max(sizes) < 200
    copies = spark.read.parquet(f"{scratch}/trips").where("trip_id = 0").count()
    assert 1 < copies < 6
