import math

import pytest

from tripdata import trip, trips_df, ts
from tripcast.operators import cleaning, reports

T0 = "2025-01-05 10:00:00"

# Trips made up for the test: (case, pickup, dropoff, distance, passengers, minutes,
# kept by the standard cleaning, kept by the strict cleaning).
EDGE_TRIPS = [
    ("ordinary sunday", T0, "2025-01-05 10:15:00", 5.5, 1, 15.0, True, True),
    ("zero duration", T0, T0, 5.5, 1, 0.0, False, False),
    ("negative duration", T0, "2025-01-05 09:58:00", 5.5, 1, -2.0, False, False),
    ("no dropoff", T0, None, 5.5, 1, None, False, False),
    ("zero distance", T0, "2025-01-05 10:15:00", 0.0, 1, 15.0, False, False),
    ("at the limit", T0, "2025-01-05 10:15:00", 200.0, 1, 15.0, True, True),
    ("over the limit", T0, "2025-01-05 10:15:00", 200.01, 1, 15.0, False, False),
    ("nan distance", T0, "2025-01-05 10:15:00", float("nan"), 1, 15.0, False, False),
    ("no distance", T0, "2025-01-05 10:15:00", None, 1, 15.0, False, False),
    ("empty cab", T0, "2025-01-05 10:15:00", 5.5, 0, 15.0, True, False),
    ("unknown passengers", T0, "2025-01-05 10:15:00", 5.5, None, 15.0, True, True),
    ("crosses a month", "2025-01-31 23:50:00", "2025-02-01 00:20:00", 5.5, 1, 30.0, True, True),
    ("crosses a second", "2025-01-05 10:00:00.9", "2025-01-05 10:00:01.1", 5.5, 1, 1 / 60, True, True),
    ("within a second", "2025-01-05 10:00:00.1", "2025-01-05 10:00:00.9", 5.5, 1, 0.0, False, False),
    ("clock change", "2025-03-09 01:50:00", "2025-03-09 03:10:00", 5.5, 1, 80.0, True, True),
]


@pytest.fixture()
def edge(spark):
    rows = [
        trip(ts(p), ts(d) if d else None, dist, pax, trip_id=i)
        for i, (_, p, d, dist, pax, *_rest) in enumerate(EDGE_TRIPS)
    ]
    return trips_df(spark, rows)


def test_whole_second_duration(edge):
    got = {r.trip_id: r.duration_minutes for r in cleaning.with_duration(edge).collect()}
    for i, case in enumerate(EDGE_TRIPS):
        want = case[5]
        if want is None:
            assert got[i] is None, case[0]
        else:
            assert math.isclose(got[i], want, abs_tol=1e-9), case[0]


def test_duration_ignores_session_zone(spark, edge):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.trip_id: r.duration_minutes for r in cleaning.with_duration(edge).collect()}
        exact = {r.trip_id: r.duration_minutes for r in reports.positive_durations(edge).collect()}
        hours = {r.trip_id: r.pickuphour for r in cleaning.with_time_features(edge).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    last = len(EDGE_TRIPS) - 1
    assert got[last] == 80.0 and exact[last] == 80.0 and hours[last] == 1


def test_standard_and_strict_filters(edge):
    standard = {r.trip_id for r in cleaning.standard_silver(edge).collect()}
    strict = {r.trip_id for r in cleaning.strict_filtered(edge).collect()}
    for i, case in enumerate(EDGE_TRIPS):
        assert (i in standard) == case[6], case[0]
        assert (i in strict) == case[7], case[0]


def test_time_features(edge):
    rows = {r.trip_id: (r.pickuphour, r.dayof_week, r.month) for r in cleaning.with_time_features(edge).collect()}
    assert rows[0] == (10, 1, 1)
    assert rows[11] == (23, 6, 1)


def test_report_duration_keeps_sub_second_trip(edge):
    kept = {r.trip_id: r.duration_minutes for r in reports.positive_durations(edge).collect()}
    assert math.isclose(kept[13], 0.8 / 60, rel_tol=1e-12)
    assert 1 not in kept and 2 not in kept and 3 not in kept


def test_fill_defaults_then_dedup_merges_null_and_default(spark):
    a = trip(ts(T0), ts("2025-01-05 10:15:00"), passengers=None)
    b = trip(ts(T0), ts("2025-01-05 10:15:00"), passengers=1)
    df = trips_df(spark, [a, b])
    assert cleaning.deduplicate(df).count() == 2
    filled = cleaning.fill_defaults(df)
    assert cleaning.deduplicate(filled).count() == 1
    assert cleaning.fill_defaults(filled).collect() == filled.collect()


def test_fill_defaults_replaces_nan_surcharge(spark):
    df = trips_df(spark, [trip(ts(T0), ts("2025-01-05 10:15:00"), congestion_surcharge=float("nan"), Airport_fee=None,
                               RatecodeID=None, store_and_fwd_flag=None)])
    row = cleaning.fill_defaults(df).first()
    assert (row.congestion_surcharge, row.Airport_fee, row.RatecodeID, row.store_and_fwd_flag) == (0.0, 0.0, 1, "N")


def test_deduplicate_treats_nan_and_null_as_equal(spark):
    rows = [trip(ts(T0), ts("2025-01-05 10:15:00"), distance=float("nan"), tip_amount=None) for _ in range(3)]
    assert cleaning.deduplicate(trips_df(spark, rows)).count() == 1


def test_distance_filter_is_pushed_to_parquet(spark, small_dir):
    silver = cleaning.standard_silver(spark.read.parquet(f"{small_dir}/taxi_trips.parquet"))
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(trip_distance,0.0)" in plan


def test_hourly_report_reads_only_needed_columns(spark, small_dir):
    report = reports.avg_duration_by_hour(
        cleaning.standard_silver(spark.read.parquet(f"{small_dir}/taxi_trips.parquet"))
    )
    plan = report._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "fare_amount" not in read and "tpep_pickup_datetime" in read
