"""Objects whose content changed while the catalog's last change time did
not are reported; catalog-visible changes, unchanged objects and objects
never copied are not."""

import datetime as dt

from snapshelf.operators.versions import fingerprint_drift
from snapshelf.sources.schemas import CATALOG, OBJECT_LOG

T0 = dt.datetime(2026, 3, 1, 6, 0)


def log_row(name, version, run_id, commit_ts):
    row = dict.fromkeys(OBJECT_LOG.fieldNames())
    row.update(run_id=run_id, request_id=run_id, request_ts=T0, object_schema="S", object_name=name,
               curr_schema_name=f"S_V{version}", curr_table_version=version, target_fingerprint="fp",
               source_commit_ts=commit_ts, target_commit_ts=T0, target_bytes=10, source_row_count=1,
               target_row_count=1, action="CREATE", create_ts=T0)
    return tuple(row[f] for f in OBJECT_LOG.fieldNames())


def test_reports_only_silent_rewrites(spark):
    day = dt.timedelta(days=1)
    catalog = spark.createDataFrame([
        ("TABLE", "DB", "S", "silent", 100, 1, T0),            # rewritten, catalog unchanged
        ("TABLE", "DB", "S", "silent", 100, 1, T0),            # repeated listing row
        ("TABLE", "DB", "S", "visible", 200, 1, T0 + day),     # rewritten, catalog moved on
        ("TABLE", "DB", "S", "same", 300, 1, T0),              # unchanged
        ("TABLE", "DB", "S", "new", 400, 1, T0),               # never copied
        ("TABLE", "DB", "INFORMATION_SCHEMA", "silent", 1, 1, T0),
    ], CATALOG)
    log = spark.createDataFrame([
        log_row("silent", 1, 1, T0 - day), log_row("silent", 2, 2, T0),
        log_row("visible", 1, 1, T0), log_row("same", 1, 1, T0),
    ], OBJECT_LOG)
    src = spark.createDataFrame([("S", "silent", "a"), ("S", "visible", "b"), ("S", "same", "c"),
                                 ("S", "new", "d")], "object_schema string, object_name string, fingerprint string")
    tgt = spark.createDataFrame([("S", "silent", 1, "a"), ("S", "silent", 2, "x"), ("S", "visible", 1, "y"),
                                 ("S", "same", 1, "c")],
                                "object_schema string, object_name string, table_version int, fingerprint string")
    got = [tuple(r) for r in fingerprint_drift(catalog, src, tgt, log).collect()]
    assert got == [("S", "silent", 2, T0, T0, 100)]
