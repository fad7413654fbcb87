"""Audit queries on small hand-made logs."""

import datetime as dt

from snapshelf.operators.audit import call_durations, job_status, job_status_begin, missing_objects
from snapshelf.sources.schemas import CATALOG, DUE_PARTITIONS, OBJECT_LOG, PUBLISHED, RUN_LOG

UTC = dt.timezone.utc


def at(h, m):
    return dt.datetime(2024, 1, 1, h, m, tzinfo=UTC)


def test_job_status_hand_case(spark):
    due = spark.createDataFrame([(1, p, 1, at(10, 0)) for p in (1, 2, 3, 4)], DUE_PARTITIONS)
    log = spark.createDataFrame([
        (1, at(10, 1), 1, 11, 1, "P", "BEGIN", "m"), (2, at(10, 2), 1, 11, 1, "P", "END", "m"),
        (3, at(10, 1), 1, 12, 2, "P", "BEGIN", "m"),
        (4, at(10, 1), 1, 13, 3, "P", "BEGIN", "m"), (5, at(10, 3), 1, 13, 3, "P", "FAILURE", "m"),
        (6, at(9, 59), 1, 14, 4, "P", "END", "m")], RUN_LOG)
    got = {r["partition_id"]: (r["session_id"], r["status"]) for r in job_status(due, log).collect()}
    assert got == {1: (11, "END"), 2: (12, "BEGIN"), 3: (13, "FAILURE"), 4: (0, "WAIT TO COMPLETE")}
    begun = {r["partition_id"]: r["begin_ts"] for r in job_status_begin(due, log).collect()}
    assert begun[1] == dt.datetime(2024, 1, 1, 10, 1) and begun[4] is None


def test_call_durations_pairs_each_start_with_next_outcome(spark):
    log = spark.createDataFrame([
        (1, at(1, 0), 1, 7, None, "SYNC", "BEGIN", "m"), (2, at(1, 5), 1, 7, None, "SYNC", "END", "m"),
        (3, at(2, 0), 1, 7, None, "SYNC", "BEGIN", "m"), (4, at(2, 0), 1, 7, None, "SYNC", "FAILURE", "m"),
        (5, at(2, 0), 1, 7, None, "SYNC", "END", "m"),
        (6, at(3, 0), 1, 7, None, "SYNC", "BEGIN", "m"), (7, at(3, 0), 1, 7, None, "COMPACT", "END", "m")], RUN_LOG)
    got = sorted((r["begin_ts"], r["outcome"], r["seconds"]) for r in call_durations(log).collect())
    assert got == [(dt.datetime(2024, 1, 1, 1, 0), "END", 300.0), (dt.datetime(2024, 1, 1, 2, 0), "FAILURE", 0.0),
                   (dt.datetime(2024, 1, 1, 3, 0), "RUNNING", None)]


def test_missing_objects_matches_whole_names(spark):
    ts = at(0, 0)
    cat = spark.createDataFrame([("BASE TABLE", "DB", "S", "ORDERS", 1, 1, ts), ("VIEW", "DB", "S", "v1", None, None, ts),
                                 ("BASE TABLE", "DB", "INFORMATION_SCHEMA", "TABLES", 1, 1, ts)], CATALOG)

    def log_row(name, version, action):
        vals = {f.name: None for f in OBJECT_LOG.fields}
        vals.update(run_id=1, request_id=1, object_schema="S", object_name=name, action=action,
                    curr_schema_name="S_x", curr_table_version=version)
        return tuple(vals[f.name] for f in OBJECT_LOG.fields)

    log = spark.createDataFrame([log_row("ORDERS", 1, "CREATE"), log_row("V1", 1, "CREATE"),
                                 log_row("V1", 1, "DROP"), log_row("ORDER", 1, "CREATE")], OBJECT_LOG)
    pub = spark.createDataFrame([("S", "orders", "S_x", "ORDERS_000001", 1, ts)], PUBLISHED)
    got = {r["name"]: r["stage"] for r in missing_objects(cat, log, pub).collect()}
    assert got == {"ORDERS": "present", "V1": "snapshot", "ORDER": "source"}
