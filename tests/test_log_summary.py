"""The short form of the object log stands for the whole log."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapshelf.operators.content import table_digests
from snapshelf.operators.retention import expired_versions
from snapshelf.operators.spans import PLACE
from snapshelf.operators.versions import latest_create, latest_versions, live_versions
from snapshelf.plans.compact import compact
from snapshelf.plans.log_summary import LogSummary
from snapshelf.plans.store import SnapshotStore
from snapshelf.plans.sync import OWN_DIGEST, SyncSettings
from snapshelf.plans.sync_tables import sync_tables
from snapshelf.sources.schemas import OBJECT_LOG
from snapshelf.sources.tables import read_table


def rows_of(df):
    return sorted(map(repr, df.collect()))


def log_of(spark, uses):
    """A log with one row per ``(run, version, action)`` of one object."""
    rows = [{"run_id": run, "object_schema": "S", "object_name": "T", "curr_schema_name": "S_1", "curr_table_version": v, "action": a} for run, v, a in uses]
    return spark.createDataFrame(rows, OBJECT_LOG)


def test_spans_end_with_a_run_that_does_not_name_the_version(spark, work_dir):
    uses = [(1, 1, "CREATE"), (2, 1, "REFERENCE"), (3, 2, "CREATE"), (4, 1, "REFERENCE"), (4, 2, "REFERENCE"), (5, 1, "DROP"), (6, 2, "REFERENCE"), (5, 9, "DROP")]
    log = log_of(spark, uses)
    expected = {(1, 1, 2, 5), (1, 4, 4, 5), (2, 3, 6, None)}
    for runs in ([6], [1, 2, 3, 4, 5, 6], [2, 5, 6]):
        summary = LogSummary(spark, f"{work_dir}/{len(runs)}", parts=4)
        for r in runs:
            summary.extend(log.filter(F.col("run_id") <= r))
        assert {tuple(r)[3:] for r in summary.spans().collect()} == expected
        assert summary.extend(log) == 0


def test_an_extension_stopped_before_its_commit_can_be_repeated(spark, work_dir, monkeypatch):
    log = log_of(spark, [(1, 1, "CREATE"), (2, 2, "CREATE"), (3, 2, "REFERENCE")])
    summary = LogSummary(spark, work_dir, parts=4)
    summary.extend(log.filter("run_id = 1"))
    before = rows_of(summary.spans())

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(summary._runs, "replace", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            summary.extend(log)
    assert rows_of(summary.spans()) == before
    assert summary.extend(log) == 2
    assert {tuple(r)[3:] for r in summary.spans().collect()} == {(1, 1, 1, None), (2, 2, 3, None)}


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_operators_return_the_same_from_the_summary_and_newer_rows(spark, data_dir, work_dir, where):
    log = read_table(spark, f"{data_dir}/{where}", "object_log")
    runs = [r[0] for r in log.select("run_id").distinct().orderBy("run_id").collect()]
    cut = runs[len(runs) * 2 // 3]
    summary = LogSummary(spark, work_dir, parts=4)
    summary.extend(log.filter(F.col("run_id") <= cut))
    short = summary.short_log(5).unionByName(log.filter(F.col("run_id") > cut))
    for of in (latest_versions, latest_create, live_versions, lambda rows: expired_versions(rows, 5)):
        assert rows_of(of(short)) == rows_of(of(log))
    summary.extend(log)
    syncs = [r[0] for r in log.filter("action <> 'DROP'").select("run_id").distinct().orderBy("run_id").collect()]
    run = syncs[len(syncs) // 2]
    named = log.filter((F.col("run_id") == run) & (F.col("action") != "DROP")).select(*PLACE).distinct()
    assert rows_of(summary.spans().filter(F.lit(run).between(F.col("from_run"), F.col("to_run"))).select(*PLACE)) == rows_of(named) != []


def test_a_store_with_a_summarised_log_syncs_and_compacts_alike(spark, work_dir):
    """Also: the digests that a sync logs equal those of the copies as read back."""
    logs = []
    for summarise in (False, True):
        store = SnapshotStore(spark, f"{work_dir}/{summarise}")
        for n in range(1, 5):
            now = dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)
            tables = {("S", "steady"): spark.range(5), ("S", "moving"): spark.range(n * 10).withColumn("x", F.lit(None).cast("string")),
                      ("S", "empty"): spark.createDataFrame([], f"a{n} int")}
            sync_tables(spark, store, tables, now, n * 1000, SyncSettings(feed_schema=None), compact_after=False)
            if summarise:
                store.summarise_log()
        made = store.object_log().filter("action = 'CREATE'").collect()
        copies = {(r["curr_schema_name"], f"{r['object_name']}_{r['curr_table_version']:06d}"): r for r in made}
        read = table_digests({c: store.read_version(*c) for c in copies}).collect()
        assert len(read) == 9
        for r in read:
            logged = copies[r["object_schema"], r["object_name"]]
            assert (logged["target_fingerprint"], logged["target_row_count"]) == (OWN_DIGEST + r["fingerprint"], r["row_count"])
            assert logged["source_fingerprint"] == logged["target_fingerprint"]
        compact(spark, store, 2, 5000, dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc))
        logs.append(rows_of(store.object_log().drop("request_id", "target_bytes")))
        assert len(store.list_copies()) == 5
    assert logs[0] == logs[1]
    with pytest.raises(ValueError, match="summarised"):
        store.commit_run(store.object_log(), 1000)
