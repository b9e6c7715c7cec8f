import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripcast import schema as S
from tripcast.operators import requests

PAYLOAD = {
    "pickuphour": 17, "dayof_week": 4, "month": 6, "trip_distance": 3.25, "PULocationID": 48,
    "DOLocationID": 161, "congestion_surcharge": 2.5, "cbd_congestion_fee": 0.75, "total_amount": 19.4,
}


def _body(**changes):
    data = dict(PAYLOAD)
    for k, v in changes.items():
        if v is _MISSING:
            data.pop(k)
        else:
            data[k] = v
    return json.dumps(data)


_MISSING = object()

# Request bodies made up for the test, some deliberately malformed or cut off.
CASES = [
    ("as sent", _body(), True),
    ("reordered", json.dumps(dict(reversed(list(PAYLOAD.items())))), True),
    ("extra field", _body(client_note="made-up note for the test ✓"), True),
    ("hour as text", _body(pickuphour="10"), True),
    ("hour as float", _body(pickuphour=10.0), True),
    ("hour 99", _body(pickuphour=99), True),
    ("negative distance", _body(trip_distance=-1), True),
    ("padded", "  \n" + _body() + "\n ", True),
    ("hour fraction", _body(pickuphour=10.5), False),
    ("hour word", _body(pickuphour="ten"), False),
    ("hour null", _body(pickuphour=None), False),
    ("hour missing", _body(pickuphour=_MISSING), False),
    ("hour boolean", _body(pickuphour=True), False),
    ("total NaN text", _body(total_amount="NaN"), False),
    ("total Infinity text", _body(total_amount="Infinity"), False),
    ("hour beyond 32 bits", _body(pickuphour=2**31), False),
    ("wrong case name", _body().replace('"pickuphour"', '"PickupHour"'), False),
    ("cut off", _body()[:40], False),
    ("empty", "", False),
    ("not json", "hello there", False),
    ("trailing text", _body() + " trailing", False),
    ("two objects", _body() + _body(), False),
    ("array", "[" + _body() + "]", False),
]


@pytest.fixture()
def parsed(spark):
    rows = [(i, None, body) for i, (_, body, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp_ntz, body string")
    return {r.request_id: r for r in requests.parse_requests(df).collect()}


def test_validation_cases(parsed):
    for i, (name, _, valid) in enumerate(CASES):
        row = parsed[i]
        assert row.is_valid == valid, name
        assert (row.errors is None) == valid, name
    assert parsed[3].pickuphour == 10 and parsed[4].pickuphour == 10


def test_rejects_keep_raw_body(spark, parsed):
    rows = [(i, None, body) for i, (_, body, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp_ntz, body string")
    rejects = {r.request_id: r for r in requests.request_rejects(requests.parse_requests(df)).collect()}
    assert set(rejects) == {i for i, c in enumerate(CASES) if not c[2]}
    assert all(r.reason for r in rejects.values())
    assert rejects[17].body == CASES[17][1]


def _python_fields(body):
    """Brute-force reading of one request with Python's json module."""
    try:
        obj = json.loads(body.strip(" \t\n\r"))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for name in S.REQUEST_FIELDS:
        v = obj.get(name)
        if isinstance(v, bool) or v is None:
            out[name] = None
            continue
        try:
            f = float(v)
        except (TypeError, ValueError):
            out[name] = None
            continue
        if isinstance(v, str) and v.strip().lower() in {"nan", "inf", "infinity", "-inf", "-infinity", "+inf"}:
            f = float("nan")
        if not math.isfinite(f):
            out[name] = None
        elif name in S.REQUEST_INT_FIELDS:
            out[name] = int(f) if f == int(f) and -(2**31) <= f < 2**31 else None
        else:
            out[name] = f
    return out


def test_matches_python_reading_on_dirty_requests(spark, data_root):
    df = spark.read.parquet(f"{data_root}/odd/trip_requests.parquet")
    got = requests.parse_requests(df).collect()
    mismatches = []
    for r in got:
        want = _python_fields(r.body)
        if want is None:
            if r.is_valid or any(getattr(r, n) is not None for n in S.REQUEST_FIELDS):
                mismatches.append(r.body)
            continue
        fields = {n: getattr(r, n) for n in S.REQUEST_FIELDS}
        if fields != want or r.is_valid != all(v is not None for v in want.values()):
            mismatches.append(r.body)
    assert not mismatches, mismatches[:3]


def test_scan_marks_objects(spark):
    rows = [(i, None, body) for i, (_, body, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp_ntz, body string")
    flags = {r.request_id: r.is_object for r in requests.scan_requests(df).collect()}
    assert flags[0] and flags[7] and flags[8]
    assert not any(flags[i] for i in (17, 18, 19, 20, 21, 22))


# Made-up request bodies for the generative test below.
_NUMERIC_TEXT = st.from_regex(r"\A[ ]?[+-]?([0-9]{1,6}(\.[0-9]{0,3})?|\.[0-9]{1,3})([eE][+-]?[0-9]{1,2})?[ ]?\Z")
_VALUES = st.one_of(
    st.integers(-(2**40), 2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    _NUMERIC_TEXT,
    st.sampled_from(["ten", "NaN", "Infinity", "-inf", "", "n/a", "1,5"]),
    st.none(),
    st.booleans(),
    st.just({"nested": 1}),
)
_NAMES = st.sampled_from([*S.REQUEST_FIELDS, "PickupHour", "client_note", "Month"])


@st.composite
def _bodies(draw):
    fields = draw(st.dictionaries(_NAMES, _VALUES, max_size=12))
    if draw(st.booleans()):
        fields.update({n: draw(_VALUES) for n in S.REQUEST_FIELDS})
    text = json.dumps(fields)
    if draw(st.integers(0, 9)) == 0:
        text = text[: draw(st.integers(0, len(text)))]
    return draw(st.sampled_from(["", " ", "\n", "\t "])) + text + draw(st.sampled_from(["", " ", "\r\n"]))


@settings(max_examples=12, deadline=None)
@given(st.lists(_bodies(), min_size=1, max_size=25))
def test_generated_requests_match_python_reading(spark, bodies):
    rows = [(i, None, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp_ntz, body string")
    for r in requests.parse_requests(df).collect():
        want = _python_fields(r.body)
        got = {n: getattr(r, n) for n in S.REQUEST_FIELDS}
        if want is None:
            assert not r.is_valid and all(v is None for v in got.values()), r.body
        else:
            assert got == want, r.body
            assert r.is_valid == all(v is not None for v in want.values()), r.body


def test_json_lines_files_are_read_one_request_per_line(spark, scratch):
    from tripcast.sources.requests import read_request_lines

    with open(f"{scratch}/requests.jsonl", "w") as out:
        # Request lines made up for the test: one valid, one cut off, one not JSON.
        out.write(CASES[0][1] + "\n" + CASES[17][1] + "\nhello there\n")
    rows = requests.parse_requests(read_request_lines(spark, scratch)).collect()
    assert len(rows) == 3 and len({r.request_id for r in rows}) == 3
    assert [r.is_valid for r in sorted(rows, key=lambda r: r.request_id)] == [True, False, False]


def test_repeated_fields_and_two_arrays(spark):
    # Made-up bodies: repeated names are fine, text that closes the array early is not.
    bodies = ['{"a":1,"a":2}', '{"a":1}] [{"b":2}', '{"a":1},{"b":2}', "{'a':1}", "null", "[{}]", "{}"]
    rows = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string").selectExpr(
        "request_id", "timestamp_ntz'2025-01-01 00:00:00' AS received_at", "body"
    )
    got = {r.body: r.is_object for r in requests.scan_requests(rows).collect()}
    assert got == dict(zip(bodies, [True, False, False, False, False, False, True], strict=True))
