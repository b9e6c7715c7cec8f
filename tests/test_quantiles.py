import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripcast.operators import  quantiles


def _df(spark, values, dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def _brute_rank(values, rank):
    present = [v for v in values if v is not None]
    numbers = sorted(v for v in present if not (isinstance(v, float) and math.isnan(v)))
    nans = len(present) - len(numbers)
    ordered = numbers + [float("nan")] * nans
    return ordered[rank - 1] if 1 <= rank <= len(ordered) else None


def test_discrete_quartiles_small_cases(spark):
    assert quantiles.discrete_quantiles(_df(spark, [1.0, 2.0, 3.0, 7.0]), "x", [0.25, 0.75]) == [1.0, 3.0]
    q1, q3 = quantiles.discrete_quantiles(_df(spark, [5.0, 5.0, 5.0, 5.0, 9.0]), "x", [0.25, 0.75])
    assert (q1, q3) == (5.0, 5.0)


def test_interpolated_quartiles(spark):
    m, vals = quantiles.interpolated_quantiles(_df(spark, [1.0, 2.0, 3.0, 7.0]), "x", [0.25, 0.5, 0.75])
    assert m == 4 and vals == [1.75, 2.5, 4.0]


def test_empty_column_has_no_quartiles(spark):
    assert quantiles.discrete_quantiles(_df(spark, [None, None]), "x", [0.25]) == [None]
    assert quantiles.interpolated_quantiles(_df(spark, [None]), "x", [0.5]) == (0, [None])


def test_selection_matches_sorting(spark):
    rng = random.Random(7)
    values = [rng.gauss(0, 100) for _ in range(20_000)] + [3.0] * 5000 + [None] * 10 + [float("nan")] * 3
    df = _df(spark, values).repartition(7)
    ranks = [1, 2, 4999, 5000, 12_345, 24_999, 25_000, 25_003, 25_004, 0]
    n, m, got = quantiles.ranked_values(df, "x", lambda n, m: ranks)
    assert (n, m) == (25_003, 25_000)
    for r, g in zip(ranks, got):
        want = _brute_rank(values, r)
        if want is None:
            assert g is None
        elif math.isnan(want):
            assert math.isnan(g)
        else:
            assert g == want, r


def test_two_scans_find_the_ranks_of_distinct_values(spark):
    rng, read = random.Random(5), spark.sparkContext.accumulator(0)
    values = [rng.gauss(0, 100) for _ in range(20_000)]

    def counted(value):
        read.add(1)
        return (value,)

    df = spark.createDataFrame(spark.sparkContext.parallelize(values, 3).map(counted), "x double")
    assert quantiles.discrete_quantiles(df, "x", [0.25, 0.75]) == [sorted(values)[4_999], sorted(values)[14_999]]
    assert read.value == 2 * len(values)


@pytest.mark.parametrize("count", [1, 2, 3, 7, 997, 4_999, 5_000, 5_001])
def test_every_rank_of_a_small_column(spark, count):
    df = _df(spark, [i / 7 for i in range(count)]).repartition(5)
    ranks = sorted({1, 2, 3, count // 3, count // 2, count - 1, count} & set(range(1, count + 1)))
    assert quantiles.ranked_values(df, "x", lambda n, m: ranks) == (count, count, [(r - 1) / 7 for r in ranks])


def test_ranks_at_the_edge_of_heavy_values(spark):
    df = spark.range(60_000).selectExpr("cast(id div 20000 as double) x", "id % 30000 y")
    _, ((_, _, xs), (_, _, ys)) = quantiles.ranked_values_many(
        df, [("x", lambda n, m: [1, 20_000, 20_001, 40_000, 40_001, m]), ("y", lambda n, m: [1, 2, 3, 30_000, m])]
    )
    assert xs == [0.0, 0.0, 1.0, 1.0, 2.0, 2.0]
    assert ys == [0, 0, 1, 14_999, 29_999]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=0, max_size=60))
def test_discrete_rank_rule_on_integers(spark, values):
    df = _df(spark, values, "bigint")
    present = sorted(v for v in values if v is not None)
    got = quantiles.discrete_quantiles(df, "x", [0.25, 0.75])
    if not present:
        assert got == [None, None]
    else:
        n = len(present)
        assert got == [present[max(1, math.ceil(0.25 * n)) - 1], present[max(1, math.ceil(0.75 * n)) - 1]]


def test_strict_sketch_quartiles_within_allowed_rank_error(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    from tripcast import schema as S
    from tripcast.plans.strict import build_strict_silver

    result = build_strict_silver(
        spark, f"{small_dir}/taxi_trips.parquet", f"{scratch}/silver", work=scratch, relative_error=0.01
    )
    rows = result.stage.rows
    conds = []
    for p in result.passes:
        current = rows.where(F.lit(True) if not conds else conds[-1])
        values = sorted(r[0] for r in current.select(p.column_name).collect() if r[0] is not None)
        n = len(values)
        assert p.rows_in == current.count()
        for q, prob in [(p.q1, 0.25), (p.q3, 0.75)]:
            assert q in values
            lo, hi = values.index(q) + 1, n - values[::-1].index(q)
            target = math.ceil(prob * n)
            assert min(abs(r - target) for r in (lo, hi, min(max(target, lo), hi))) <= 0.01 * n + 1
        cond = (F.col(p.column_name) >= p.lower) & (F.col(p.column_name) <= p.upper)
        conds.append(cond if not conds else conds[-1] & cond)
    assert result.silver.count() == result.passes[-1].rows_out
    assert set(result.silver.columns) == set(S.SILVER_COLUMNS)


def test_strict_counts_come_with_the_writes(spark, small_dir, scratch, monkeypatch):
    from tripcast.plans import strict

    def refused(df):
        raise AssertionError("another scan")

    trips = f"{small_dir}/taxi_trips.parquet"
    with monkeypatch.context() as patched:
        patched.setattr(type(spark.range(1)), "count", refused)
        result = strict.build_strict_silver(spark, trips, f"{scratch}/silver", work=scratch, relative_error=0.0)
        patched.setattr(type(spark.range(1)), "first", refused)
        stage = strict.write_strict_stage(spark, trips, f"{scratch}/again")
    assert result.passes[-1].rows_out == result.silver.count()
    report = strict.duplicate_report(spark, small_dir).first()
    assert (stage.rows_before, stage.rows_after) == (report.rows_before, report.rows_after)
    assert stage.rows_after == stage.rows.count() == result.passes[0].rows_in


def test_sketch_quartiles_job_meets_rank_bound(spark, small_dir):
    from tripcast.plans import profile
    from tripcast.plans.silver import standard_silver_of

    silver = standard_silver_of(spark, small_dir)
    for row in profile.quartiles(spark, small_dir).collect():
        values = sorted(r[0] for r in silver.select(row.column_name).collect() if r[0] is not None)
        n = len(values)
        assert row.q1 <= row.q3
        for q, prob in [(row.q1, 0.25), (row.q3, 0.75)]:
            assert q in values
            lo, hi = values.index(q) + 1, n - values[::-1].index(q)
            target = math.ceil(prob * n)
            nearest = min(max(target, lo), hi)
            assert abs(nearest - target) <= 0.01 * n + 1, row.column_name
