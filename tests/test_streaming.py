"""Streaming jobs over notices split into several files: the final tables
equal the batch answers however the input is batched, and a restart from
the checkpoint adds nothing twice."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from snapshelf.functions.ordering import top_per_key
from snapshelf.operators.audit import job_status
from snapshelf.sources.notices import NOTICE_COLUMNS, load_change_notices, read_feed, split_notices
from snapshelf.sources.schemas import NOTICES
from snapshelf.sources.tables import read_table
from snapshelf.streaming import jobs
from snapshelf.streaming import notices as sn
from snapshelf.streaming import status as ss
from snapshelf.streaming import tables


def split_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files, one per sub-batch, in ``folder``."""
    with_part = df.withColumn("_p", F.abs(F.xxhash64(*df.columns)) % parts)
    for p in range(parts):
        with_part.filter(F.col("_p") == p).drop("_p").coalesce(1).write.mode("overwrite").parquet(f"{folder}/in/part{p}")
    return [f"{folder}/in/part{p}" for p in range(parts)]


def stage(spark, src_dirs, dest, upto):
    """Copy the first ``upto`` sub-batches into the watched folder."""
    for i, d in enumerate(src_dirs[:upto]):
        spark.read.schema(NOTICES).parquet(d).coalesce(1).write.mode("overwrite").parquet(f"{dest}/batch{i}")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def notices(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.01", "change_notices")


def test_ingest_survives_restart_and_matches_batch_load(spark, notices, work_dir):
    parts = split_files(spark, notices, work_dir, 4)
    watched = f"{work_dir}/watched"
    stage(spark, parts, watched, 2)
    args = (f"{work_dir}/feed", f"{work_dir}/quarantine", f"{work_dir}/cp")
    q = sn.ingest_notices(spark, f"{watched}/*", *args, max_files_per_trigger=1)
    q.awaitTermination()
    stage(spark, parts, watched, 4)
    q = sn.ingest_notices(spark, f"{watched}/*", *args, max_files_per_trigger=1)
    q.awaitTermination()
    q = sn.ingest_notices(spark, f"{watched}/*", *args, max_files_per_trigger=1)
    q.awaitTermination()
    streamed = rows_of(read_feed(spark, f"{work_dir}/feed"))
    batch = rows_of(load_change_notices(spark, f"{work_dir}/in/*", f"{work_dir}/feed2", f"{work_dir}/q2"))
    assert streamed == batch
    assert len(streamed) == len(set(streamed))
    bad = spark.read.parquet(f"{work_dir}/quarantine")
    assert bad.filter(F.col("reason").isNull()).count() == 0
    assert bad.count() == split_notices(notices)[1].count()


def test_replaying_a_load_keeps_its_rows(spark, notices, work_dir):
    from snapshelf.sources.notices import append_notices
    feed, quarantine = f"{work_dir}/feed", f"{work_dir}/q"
    first = append_notices(spark, notices, feed, quarantine, load_id="B000000000000")
    again = append_notices(spark, notices, feed, quarantine, load_id="B000000000000")
    assert first == again > 0
    assert append_notices(spark, notices, feed, quarantine, load_id="B000000000001") == 0
    assert read_feed(spark, feed).count() == first


def test_latest_notice_table_is_independent_of_batching(spark, notices, work_dir):
    parts = split_files(spark, notices, work_dir, 3)
    watched = f"{work_dir}/watched"
    stage(spark, parts, watched, 1)
    q = sn.latest_notice_table(spark, f"{watched}/*", f"{work_dir}/t", f"{work_dir}/cp", max_files_per_trigger=1)
    q.awaitTermination()
    stage(spark, parts, watched, 3)
    q = sn.latest_notice_table(spark, f"{watched}/*", f"{work_dir}/t", f"{work_dir}/cp", max_files_per_trigger=1)
    q.awaitTermination()
    got = rows_of(tables.read_current(spark, f"{work_dir}/t", sn.LATEST_SCHEMA).select(*NOTICE_COLUMNS))
    valid, _ = split_notices(notices)
    want = rows_of(top_per_key(valid, ["view_name"], [F.col("ingestion_dt"), F.col("notification_dt"),
                                                      F.col("delivery_version")]).select(*NOTICE_COLUMNS))
    assert got == want


def split_by_time(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files of consecutive ingestion-time ranges
    (arrival roughly in event-time order, as a feed delivers)."""
    lo, hi = df.agg(F.min("ingestion_dt"), F.max("ingestion_dt")).collect()[0]
    step = (hi - lo) / parts
    out = []
    for p in range(parts):
        start, end = lo + step * p, (hi + dt.timedelta(seconds=1) if p == parts - 1 else lo + step * (p + 1))
        path = f"{folder}/in/part{p}"
        df.filter((F.col("ingestion_dt") >= start) & (F.col("ingestion_dt") < end)).coalesce(1).write.parquet(path)
        out.append(path)
    return out


def test_hourly_counts_with_late_rows(spark, notices, work_dir):
    parts = split_by_time(spark, notices.filter(F.col("ingestion_dt").isNotNull()), work_dir, 3)
    watched = f"{work_dir}/watched"
    stage(spark, parts, watched, 3)
    q = sn.hourly_notice_counts(spark, f"{watched}/*", f"{work_dir}/t", f"{work_dir}/cp", emit="update",
                                max_files_per_trigger=1)
    q.awaitTermination()
    got = rows_of(sn.read_counts(spark, f"{work_dir}/t", emit="update"))
    valid, _ = split_notices(notices)
    want = rows_of(valid.groupBy("view_name", F.date_trunc("hour", "ingestion_dt").cast("timestamp_ntz")
                                 .alias("window_start")).count())
    assert got == want


def test_hourly_counts_append_mode_emits_closed_windows_once(spark, work_dir):
    base = dt.datetime(2024, 1, 1)

    def n(version, hours):
        return ("A", "r", version, base + dt.timedelta(hours=hours), None)

    batches = [[n(0, 0), n(1, 0), n(0, 0)], [n(2, 1), n(3, 200)], [n(4, 400)]]
    folder = f"{work_dir}/watched"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, NOTICES).coalesce(1).write.parquet(f"{folder}/b{i}")
    q = sn.hourly_notice_counts(spark, f"{folder}/*", f"{work_dir}/t", f"{work_dir}/cp", emit="append",
                                max_files_per_trigger=1)
    q.awaitTermination()
    got = rows_of(sn.read_counts(spark, f"{work_dir}/t"))
    # Windows closed by the watermark (newest event minus seven days) are
    # written once; the exact repeat counts once; the newest window stays open.
    assert got == [("A", base, 2), ("A", base + dt.timedelta(hours=1), 1), ("A", base + dt.timedelta(hours=200), 1)]


def test_stream_job_status_equals_batch_after_restart(spark, data_dir, work_dir):
    root = f"{data_dir}/sf0.01"
    due = read_table(spark, root, "due_partitions")
    log = read_table(spark, root, "run_log")
    with_part = log.withColumn("_p", F.col("id") % 3)
    for p in range(3):
        with_part.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{work_dir}/watched/p{p}")
    q = ss.job_status_stream(spark, f"{work_dir}/watched/*", due, f"{work_dir}/t", f"{work_dir}/cp",
                             max_files_per_trigger=1)
    q.awaitTermination()
    got = rows_of(ss.current_status(spark, due, f"{work_dir}/t"))
    assert got == rows_of(job_status(due, log))


def test_stream_jobs_over_a_table_folder_equal_batch_answers(spark, data_dir):
    from snapshelf.plans import jobs
    from snapshelf.streaming import jobs as stream_jobs

    root = f"{data_dir}/sf0.001"
    assert rows_of(stream_jobs.stream_job_status(spark, root)) == rows_of(jobs.job_status(spark, root))
    assert rows_of(stream_jobs.stream_notice_ingest(spark, root)) == rows_of(jobs.load_change_notices(spark, root))
    latest = {r["view_name"]: r["delivery_version"] for r in stream_jobs.stream_latest_notice(spark, root).collect()}
    notices = read_table(spark, root, "change_notices")
    valid, _ = split_notices(notices)
    want = top_per_key(valid, ["view_name"], [F.col("ingestion_dt"), F.col("notification_dt"), F.col("delivery_version")])
    assert latest == {r["view_name"]: r["delivery_version"] for r in want.collect()}


def test_invalid_notices_are_quarantined_once(spark, work_dir):
    from snapshelf.sources.notices import append_notices

    when = dt.datetime(2024, 1, 2, 8)
    # Rows made up for the test: one valid, two without a required value.
    rows = spark.createDataFrame([("A", "r", 1, when, None), (None, "r", 2, when, None), ("B", "r", 1, None, None)], NOTICES)
    feed, quarantine = f"{work_dir}/feed", f"{work_dir}/quarantine"
    for load in ("B1", "B1", "B2"):                      # a replayed batch, then the same files again
        append_notices(spark, rows, feed, quarantine, load_id=load)
        assert read_feed(spark, feed).count() == 1
        assert sorted(r["reason"] for r in spark.read.parquet(quarantine).collect()) == [
            "ingestion_dt is null", "view_name is null"]


def test_readers_skip_a_version_that_is_being_written(spark, work_dir):
    table = f"{work_dir}/table"
    df = spark.createDataFrame([("A", 1)], "k string, n int")
    tables.upsert(spark, table, df, ["k"], 0)
    os.makedirs(f"{table}/heads/{1:012d}/_temporary")
    assert [tuple(r) for r in tables.read_current(spark, table, df.schema).collect()] == [("A", 1)]


def test_jobs_stream_tables_that_are_folders_of_files(spark, work_dir):
    at = dt.datetime(2026, 11, 1, 9)
    rows = [("V1", "r1", 1, at, at), ("V2", "r2", 1, at, None), ("V1", "r3", 2, at + dt.timedelta(hours=1), at), ("V1", "r1", 1, at, at)]
    spark.createDataFrame(rows, NOTICES).repartition(3).write.parquet(f"{work_dir}/change_notices.parquet")
    assert rows_of(jobs.stream_notice_ingest(spark, work_dir)) == sorted(set(rows), key=str)
    assert {r["view_name"]: r["resource_id"] for r in jobs.stream_latest_notice(spark, work_dir).collect()} == {"V1": "r3", "V2": "r2"}
    assert sorted((r["view_name"], r["notices"]) for r in jobs.stream_notice_counts(spark, work_dir).collect()) == [("V1", 1), ("V1", 1), ("V2", 1)]
