from tripdata import trip, trips_df, ts
from tripcast.functions.hashing import fraction_threshold
from tripcast.operators import sampling


def test_thresholds():
    assert fraction_threshold(0.1) == "1999999a"
    assert fraction_threshold(0.2) == "33333333"
    assert fraction_threshold(0.0) == "00000000"


def test_keyed_sample_is_nested_and_layout_free(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    small = {r.trip_id for r in sampling.sample_by_key(df, 0.1, 42).collect()}
    big = {r.trip_id for r in sampling.sample_by_key(df.repartition(5), 0.3, 42).collect()}
    again = {r.trip_id for r in sampling.sample_by_key(df.repartition(3), 0.1, 42).collect()}
    assert small <= big and small == again


def test_bernoulli_sample_within_bounds(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    n = df.count()
    k = sampling.bernoulli_sample(df, 0.1, 42).count()
    assert abs(k - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 1


def test_cap_rows_matches_sorting(spark):
    # Trips made up for the test: repeated keys straddle the cut-off, and a null key sorts first.
    rows = []
    for i, key in enumerate([5, 3, 3, 3, 9, 1, None, 3, 7, 7]):
        rows.append(trip(ts("2025-01-05 10:00:00"), ts("2025-01-05 10:10:00"), trip_id=key, fare_amount=float(i)))
    df = trips_df(spark, rows).repartition(3)
    order = sampling.total_order(df)
    for n in [0, 1, 3, 4, 6, 10, 20]:
        want = [tuple(r) for r in df.orderBy(*order).limit(n).collect()]
        got = sorted((tuple(r) for r in sampling.cap_rows(df, n).collect()), key=repr)
        assert got == sorted(want, key=repr), n


def test_schema_rows_report_names_types_and_nullability(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    rows = sampling.schema_rows(df).orderBy("position").collect()
    assert [r.column_name for r in rows] == df.columns
    assert rows[2].data_type == "timestamp_ntz" and rows[0].nullable in (True, False)


def test_preview_shows_chosen_columns_of_the_first_rows(spark):
    df = spark.createDataFrame([(2, "b", 1.0), (1, "z", 2.0), (1, "a", 3.0)], "trip_id long, flag string, fare double")
    chosen = sampling.preview(df, 2, columns=["fare", "trip_id"])
    assert chosen.columns == ["fare", "trip_id"] and [tuple(r) for r in chosen.collect()] == [(3.0, 1), (2.0, 1)]
    assert sampling.preview(df, 1).columns == df.columns
