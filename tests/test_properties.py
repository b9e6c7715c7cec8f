from hypothesis import given, settings
from hypothesis import strategies as st

from tripcast.operators import cleaning, sampling

ROWS = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.one_of(st.none(), st.integers(0, 3)),
        st.one_of(st.none(), st.sampled_from([0.0, 1.5, float("nan")])),
    ),
    max_size=40,
)


def key(row):
    return tuple("nan" if isinstance(v, float) and v != v else v for v in row)


@settings(max_examples=10, deadline=None)
@given(ROWS)
def test_deduplicate_is_idempotent_and_exact(spark, rows):
    df = spark.createDataFrame(rows, "trip_id bigint, passenger_count bigint, trip_distance double")
    once = cleaning.deduplicate(df)
    twice = cleaning.deduplicate(once)
    distinct = {key(r) for r in rows}
    assert once.count() == twice.count() == len(distinct)
    assert {key(tuple(r)) for r in once.collect()} == distinct


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-(10**12), 10**12), max_size=60), st.integers(0, 1000))
def test_keyed_split_is_disjoint_and_complete(spark, keys, seed):
    df = spark.createDataFrame([(k,) for k in keys], "trip_id bigint")
    split = sampling.split_by_key(df, 0.2, seed).collect()
    assert sorted(r.trip_id for r in split) == sorted(keys)
    sides = {}
    for r in split:
        assert sides.setdefault(r.trip_id, r.is_test) == r.is_test
