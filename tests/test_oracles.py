"""Each job against its expected result written as DuckDB SQL, on the smallest data folder."""

import pytest

from tripdata import duck
from tripcast.plans import  reports, silver, steps


def test_reports_are_ordered_with_null_group_last(spark, data_root):
    rows = reports.payment_report(spark, f"{data_root}/odd").collect()
    keys = [r.payment_type for r in rows]
    assert None in keys and keys[-1] is None
    assert keys[:-1] == sorted(keys[:-1])
    hours = [r.pickuphour for r in reports.hourly_duration_report(spark, f"{data_root}/odd").collect()]
    assert hours == sorted(hours)


def test_preview_keeps_order(spark, small_dir):
    got = [tuple(r) for r in steps.preview(spark, small_dir).collect()]
    want = duck(steps.PREVIEW_SQL, small_dir)
    assert [g[0] for g in got] == [w[0] for w in want]


def test_json_records_keep_null_fields(spark, data_root):
    import glob
    import json

    from tripcast.operators import reports as report_ops
    from tripcast.plans.silver import standard_silver_of
    from tripcast.sources import files
    from tripcast.workspace import new_work_dir

    path = f"{new_work_dir(spark, 'json-test')}/records"
    files.write_json(report_ops.payment_analysis(standard_silver_of(spark, f"{data_root}/odd")), path)
    records = [json.loads(line) for f in glob.glob(f"{path}/part-*.json") for line in open(f)]
    assert all(set(r) == {"payment_type", "total_trips", "avg_duration"} for r in records)
    assert any(r["payment_type"] is None for r in records)
