import os

import pytest
from pyspark.sql import functions as F

from tripdata import canonical
from tripcast import schema as S
from tripcast import workspace
from tripcast.operators import cleaning, records, reports
from tripcast.plans import silver
from tripcast.sources import files, paths, prediction_log
from tripcast.streaming.reports import run_report_stream
from tripcast.streaming.silver import run_silver_stream


def test_overwrite_replaces_and_single_file(spark, scratch):
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    files.write_parquet(df, f"{scratch}/out")
    files.write_parquet(df.limit(10), f"{scratch}/out", files=1)
    assert spark.read.parquet(f"{scratch}/out").count() == 10
    assert len(paths.data_files(spark, f"{scratch}/out")) == 1


def test_overlapping_target_is_refused(spark, scratch):
    df = spark.range(3)
    files.write_parquet(df, f"{scratch}/src")
    with pytest.raises(ValueError):
        files.write_parquet(spark.read.parquet(f"{scratch}/src"), f"{scratch}/src/inner", source=f"{scratch}/src")
    assert spark.read.parquet(f"{scratch}/src").count() == 3


def test_log_append_accumulates_and_keeps_ids_unique(spark, small_dir, scratch):
    log_path = f"{scratch}/log"
    seed = spark.read.parquet(f"{small_dir}/eta_predictions.parquet")
    prediction_log.append_log(seed, log_path)
    first = prediction_log.next_id(spark, log_path)
    assert first == seed.agg(F.max("id")).first()[0] + 1
    rows = seed.drop("id").withColumn("id", F.lit(first) + F.monotonically_increasing_id())
    prediction_log.append_log(rows, log_path)
    prediction_log.write_log_batch(rows.withColumn("id", F.col("id") + 10**9), log_path, "stream-000000000001")
    prediction_log.write_log_batch(rows.withColumn("id", F.col("id") + 10**9), log_path, "stream-000000000001")
    log = prediction_log.read_log(spark, log_path)
    assert log.count() == 3 * seed.count()
    assert log.select("id").distinct().count() == log.count()
    assert log.columns == S.LOG_COLUMNS


def test_silver_stream_resumes_without_loss_or_repeats(spark, small_dir, scratch):
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/silver", f"{scratch}/ckpt"
    os.makedirs(landing)
    raw = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    halves = raw.randomSplit([0.5, 0.5], seed=1)
    for i, half in enumerate(halves):
        half.coalesce(1).write.parquet(f"{landing}/arrival{i}")
        run_silver_stream(spark, f"{landing}/arrival*", target, ckpt)
    out = run_silver_stream(spark, f"{landing}/arrival*", target, ckpt)  # restart with nothing new
    assert canonical(out.collect()) == canonical(cleaning.standard_silver(raw).collect())


def test_report_stream_equals_batch_report(spark, small_dir, scratch):
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/report", f"{scratch}/ckpt"
    raw = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    halves = raw.randomSplit([0.5, 0.5], seed=2)
    for i, half in enumerate(halves):
        half.coalesce(1).write.parquet(f"{landing}/arrival{i}")
        streamed = run_report_stream(spark, f"{landing}/arrival*", "payment", target, ckpt)
    streamed = run_report_stream(spark, f"{landing}/arrival*", "payment", target, ckpt)
    batch = reports.payment_analysis(cleaning.standard_silver(raw))
    assert canonical(streamed.collect(), 9) == canonical(batch.collect(), 9)


def test_continuous_streams_pick_up_new_files(spark, small_dir, scratch):
    from tripcast.streaming.reports import read_report, start_report_stream
    from tripcast.streaming.silver import start_silver_stream

    landing = f"{scratch}/landing"
    raw = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    first, second = raw.randomSplit([0.5, 0.5], seed=4)
    first.coalesce(1).write.parquet(f"{landing}/arrival0")
    silver_q = start_silver_stream(spark, f"{landing}/arrival*", f"{scratch}/silver", f"{scratch}/ck1", "1 second")
    report_q = start_report_stream(spark, f"{landing}/arrival*", "hourly", f"{scratch}/report", f"{scratch}/ck2", "1 second")
    try:
        silver_q.processAllAvailable()
        report_q.processAllAvailable()
        second.coalesce(1).write.parquet(f"{landing}/arrival1")
        silver_q.processAllAvailable()
        report_q.processAllAvailable()
    finally:
        silver_q.stop()
        report_q.stop()
    assert spark.read.parquet(f"{scratch}/silver").count() == cleaning.standard_silver(raw).count()
    want = reports.avg_duration_by_hour(cleaning.standard_silver(raw))
    assert canonical(read_report(spark, "hourly", f"{scratch}/report").collect(), 9) == canonical(want.collect(), 9)


def test_database_comes_from_the_session(spark):
    spark.conf.set(silver.DATABASE_KEY, "jdbc:made-up:address")
    try:
        assert silver.database_target(spark, "/work/run-1") == silver.DatabaseTarget("jdbc:made-up:address", "taxi_silver_run_1")
    finally:
        spark.conf.unset(silver.DATABASE_KEY)


def test_row_numbers_have_no_gaps(spark, scratch):
    spark.range(1000).repartition(7).write.parquet(f"{scratch}/rows")
    for df in [spark.read.parquet(f"{scratch}/rows").where("id % 3 = 0"), spark.range(0), spark.range(10, numPartitions=20)]:
        assert sorted(r.n for r in df.select(records.row_numbers(df).alias("n")).collect()) == list(range(df.count()))


def test_local_sessions_need_no_work_folder_setting(spark, small_dir, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_KEY", "spark.tripcast.unset")
    assert silver.silver_standard(spark, small_dir).count() > 0
    assert workspace.checkpoint_root(spark) == workspace.checkpoint_root(spark) and spark.conf.get(workspace.CHECKPOINT_KEY, None) is None
