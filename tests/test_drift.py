"""Running totals, medians and drift on rows built for the tests."""

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tripdata import trip, trips_df, ts
from tripcast import schema as S
from tripcast.operators import drift, reports, running
from tripcast.operators.cleaning import standard_silver

NAN = float("nan")


def test_running_totals_with_a_group_over_many_ranges(spark, scratch):
    letters = random.Random(1)
    rows = [(letters.choice(["a", "a", "a", "b", None]), letters.choice([NAN, None, 0.0, -0.0, 1.5, *map(float, range(50))])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, v double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = running.running_totals(df, ["k"], "v", {"n": F.count(F.lit(1))}, f"{scratch}/ranges").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.parquet(f"{scratch}/ranges").select("value_range").where("k = 'a'").distinct().count() > 1
    place = lambda v: (0, 0) if v is None else (2, 0) if v != v else (1, v)
    assert len(found) == len({(k, place(v)) for k, v in rows})
    for r in found:
        group = [place(v) for k, v in rows if k == r.k]
        assert (r.n, r.up_to_n, r.all_n) == (group.count(place(r.v)), sum(v <= place(r.v) for v in group), len(group))


def test_route_medians_with_one_dominant_pair(spark, scratch):
    letters, rows = random.Random(2), []
    for i in range(900):
        pair = (161, 236) if i % 3 == 0 else (letters.randint(1, 6), letters.randint(1, 6))
        seconds = letters.choice([300, 300, letters.randint(1, 3000)])
        start = ts("2025-03-01 10:00:00")
        rows.append(trip(start, start + dt.timedelta(seconds=seconds), trip_id=i, PULocationID=pair[0], DOLocationID=pair[1]))
    found = reports.route_durations(standard_silver(trips_df(spark, rows)), f"{scratch}/minutes").collect()
    wanted = {}
    for r in rows:
        wanted.setdefault((r["PULocationID"], r["DOLocationID"]), []).append((r[S.DROPOFF] - r[S.PICKUP]).total_seconds() / 60)
    assert {(r[0], r[1]): r.total_trips for r in found} == {pair: len(m) for pair, m in wanted.items()}
    for r in found:
        minutes = wanted[r[0], r[1]]
        assert r.avg_duration == pytest.approx(statistics.mean(minutes)) and r.median_duration == pytest.approx(statistics.median(minutes))


def feature_rows(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "v double").select(*[F.col("v").alias(name) for name in S.FEATURES])


@pytest.mark.parametrize("served", [[1, 2, 2, NAN], [NAN, NAN], [-1, 99, math.inf, 3], [1, 2, 2, 2, 5, 9]])
def test_feature_gaps_match_counting(spark, scratch, served):
    train = [1, 2, 2, 2, 5, 9] * 5
    found = drift.feature_drift(feature_rows(spark, train), feature_rows(spark, served), f"{scratch}/values").collect()
    share = lambda values, v: sum(x <= v or v != v for x in values) / len(values)
    gap = max(abs(share(train, v) - share(served, v)) for v in [*train, *served])
    finite = [v for v in served if math.isfinite(v)]
    outside = sum(not 1 <= v <= 9 for v in served) / len(served)
    assert sorted(r.feature for r in found) == sorted(S.FEATURES)
    for r in found:
        assert r.gap == pytest.approx(gap) and r.outside_share == pytest.approx(outside) and r.train_mean == pytest.approx(3.5)
        assert r.served_mean == (pytest.approx(statistics.mean(finite)) if finite else None)


def test_repeated_links_and_trips_count_once(spark, scratch):
    log = [(1, "v1", 8, 10.0), (2, "v1", 8, 12.0), (3, "v1", 8, NAN), (4, "v2", 99, 5.0), (5, "v2", 7, 5.0)]
    links = [(1, 100), (1, 100), (1, 101), (2, 100), (3, 100), (4, 102), (5, None), (5, 999), (77, 100)]
    trips = [(100, 9.0), (100, 9.0), (101, 20.0), (102, 6.0), (102, 8.0), (103, 1.0)]
    found = drift.prediction_drift(
        spark.createDataFrame(log, "id long, model_version string, pickuphour int, predicted_duration double"),
        spark.createDataFrame(links, "prediction_id long, trip_id long"),
        spark.createDataFrame(trips, "trip_id long, duration_minutes double"), f"{scratch}/errors",
    )
    rows = {(r.model_version, r.pickuphour): tuple(r)[2:] for r in found.collect()}
    assert set(rows) == {("v1", 8), ("v2", 99)}
    assert rows["v1", 8] == pytest.approx((3, 32 / 3, 38 / 3, 14 / 3, 1.0)) and rows["v2", 99] == pytest.approx((2, 5.0, 7.0, 2.0, -2.0))
