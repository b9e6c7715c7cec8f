"""Silver kept by delivery, and quartiles from its daily summaries."""

import datetime as dt
import math
import os
import random

import pytest

from tripdata import canonical, trip, trips_df, ts
from tripcast import schema as S
from tripcast.operators.cleaning import standard_silver
from tripcast.plans import incremental


def day_trips(day, n, first_id=0, **columns):
    start = ts(f"{day} 08:00:00")
    return [trip(start, start + dt.timedelta(minutes=3 + i % 40), distance=1.0 + i % 7, trip_id=first_id + i, **columns) for i in range(n)]


def data_files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def days_of(found):
    return {part for path in found for part in path.split("/") if part.startswith("pickup_date=")}


def test_deliveries_equal_a_full_rebuild_and_touch_only_their_days(spark, scratch):
    table = f"{scratch}/table"
    deliveries = [
        day_trips("2025-01-01", 20) + day_trips("2025-01-02", 5, 100),
        day_trips("2025-01-02", 7, 100) + [trip(ts("2025-01-03 09:00:00"), ts("2025-01-03 08:00:00"))],
        [trip(ts("2025-01-05 09:00:00"), None)],
    ]
    before = set()
    for number, rows in enumerate(deliveries, 1):
        assert incremental.add_delivery(spark, table, number, trips_df(spark, rows))
        added = data_files(table) - before
        assert before <= data_files(table)
        assert days_of(added) == [{"pickup_date=2025-01-01", "pickup_date=2025-01-02"}, {"pickup_date=2025-01-02"}, set()][number - 1]
        before |= added
    ledger = incremental.read_ledger(spark, table).orderBy("delivery").collect()
    assert [tuple(r)[:5] for r in ledger] == [(1, 25, 25, 2, 25), (2, 8, 7, 1, 32), (3, 1, 0, 0, 32)]
    assert not incremental.add_delivery(spark, table, 2, trips_df(spark, deliveries[0])) and data_files(table) == before
    whole = standard_silver(trips_df(spark, sum(deliveries, [])))
    assert canonical(incremental.read_table(spark, table).collect()) == canonical(whole.collect())


def test_a_delivery_is_read_once_for_its_rows_and_counts(spark, scratch):
    table, read = f"{scratch}/table", spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    twice = trip(ts("2025-01-01 09:00:00"), ts("2025-01-01 09:10:00"))
    rows = trips_df(spark, [twice, twice, trip(ts("2025-01-02 09:00:00"), None), trip(ts("2025-01-03 09:00:00"), ts("2025-01-03 09:05:00"))])
    assert incremental.add_delivery(spark, table, 1, spark.createDataFrame(rows.rdd.map(counted), rows.schema))
    assert read.value == 4
    assert incremental.add_delivery(spark, table, 2, rows.limit(0))
    ledger = incremental.read_ledger(spark, table).orderBy("delivery").collect()
    assert [tuple(r)[:5] for r in ledger] == [(1, 4, 3, 2, 3), (2, 0, 0, 0, 3)]
    assert ledger[0].days == [dt.date(2025, 1, 1), dt.date(2025, 1, 3)] and not ledger[1].days


def test_failed_delivery_changes_nothing_and_can_come_again(spark, scratch, monkeypatch):
    table = f"{scratch}/table"
    assert incremental.read_table(spark, table).isEmpty() and incremental.rolling_quartiles(spark, table).isEmpty()
    incremental.add_delivery(spark, table, 1, trips_df(spark, day_trips("2025-01-01", 4)))
    more = trips_df(spark, day_trips("2025-01-01", 3, 50))

    def failing(silver):
        raise RuntimeError("failure made up for the test")

    monkeypatch.setattr(incremental, "summarise", failing)
    with pytest.raises(RuntimeError):
        incremental.add_delivery(spark, table, 2, more)
    assert incremental.read_table(spark, table).count() == 4 and incremental.read_ledger(spark, table).count() == 1
    monkeypatch.undo()
    assert incremental.add_delivery(spark, table, 2, more) and incremental.read_table(spark, table).count() == 7


def test_quartiles_of_every_span_stay_within_their_rank_error(spark, scratch):
    table, letters, rows = f"{scratch}/table", random.Random(8), []
    for day in [1, 2, 3, 9, 10, 20]:
        for row in day_trips(f"2025-01-{day:02}", letters.choice([1, 3, 1500]), day * 10_000):
            fare = letters.choice([None, float("nan"), 5.0, letters.uniform(0, 90)])
            rows.append(row | {"fare_amount": fare, "total_amount": None if day == 20 else letters.gauss(20, 5)})
    incremental.add_delivery(spark, table, 1, trips_df(spark, rows))
    found = {(r.last_date, r.column_name): r for r in incremental.rolling_quartiles(spark, table).collect()}
    silver = incremental.read_table(spark, table).collect()
    wanted = 0
    for last in {r[S.PICKUP].date() for r in silver}:
        for column in S.OUTLIER_COLUMNS:
            span = [r[column] for r in silver if dt.timedelta(0) <= last - r[S.PICKUP].date() < dt.timedelta(7)]
            span = sorted(v for v in span if v is not None and not math.isnan(v))
            wanted += bool(span)
            for value, share in ((found[last, column].q1, 0.25), (found[last, column].q3, 0.75)) if span else ():
                places = [i for i, v in enumerate(span, 1) if v == value]
                assert found[last, column].n == len(span) and places
                assert min(abs(i - math.ceil(share * len(span))) for i in places) <= 0.01 * len(span) + 1
    assert wanted == len(found)


def test_new_trips_change_only_the_spans_that_hold_them(spark, scratch):
    table = f"{scratch}/table"
    read = lambda: {tuple(r) for r in incremental.rolling_quartiles(spark, table).collect()}
    incremental.add_delivery(spark, table, 1, trips_df(spark, sum((day_trips(f"2025-01-{d:02}", 900, d * 1000) for d in range(1, 15)), [])))
    before = read()
    assert before == read()
    incremental.add_delivery(spark, table, 2, trips_df(spark, day_trips("2025-01-04", 50)))
    assert {row[0].day for row in read() - before} == set(range(4, 11))
