"""Sync of a source kept as one table per object, with any payload schema.

Each source table is digested (in bounded batches of union jobs) and
compared with the digest of its latest stored version; every changed table is written as
its own new version -- several writes run at once from a small thread pool,
each a distributed Spark write -- and the run is committed in one log write,
as for long sources.  What a copy holds is counted and digested while it is written.  Versions of one object may differ in schema: each
version keeps the schema it was copied with.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshelf.operators.content import table_digests
from snapshelf.operators.versions import create_rows_for, latest_versions, reference_rows
from snapshelf.plans.compact import compact
from snapshelf.plans.store import SnapshotStore
from snapshelf.plans.sync import OWN_DIGEST, SyncSettings, _run

Key = tuple[str, str]


def _stored(store: SnapshotStore, ns: str, name: str, version: int, like: DataFrame) -> DataFrame:
    return store.read_version(ns, f"{name}_{version:06d}", like.schema)


def sync_tables(spark: SparkSession, store: SnapshotStore, tables: Mapping[Key, DataFrame], run_ts: dt.datetime,
                run_id: int | None = None, settings: SyncSettings = SyncSettings(feed_schema=None),
                catalog: DataFrame | None = None, parallelism: int = 4,
                compact_after: bool = True) -> DataFrame:
    """One full sync of ``tables``; returns the run's log rows (none when
    nothing changed).  ``catalog`` (optional) supplies sizes and last-change
    times; without it the run time stands in for the change time."""
    rid = run_id if run_id is not None else store.next_run_id(run_ts)
    dated = run_ts.astimezone(dt.timezone.utc).strftime("%Y_%m_%d")

    def body(_session: int) -> DataFrame:
        log = store.version_log()
        src = {(r["object_schema"], r["object_name"]): r for r in table_digests(tables).collect()}
        latest = {(r["object_schema"], r["object_name"]): r for r in latest_versions(log).collect()}
        stored = {k: r["target_fingerprint"].removeprefix(OWN_DIGEST) for k, r in latest.items()
                  if (r["target_fingerprint"] or "").startswith(OWN_DIGEST)}
        unknown = {k: _stored(store, latest[k]["curr_schema_name"], k[1], int(latest[k]["curr_table_version"]),
                              tables[k]) for k in tables if k in latest and k not in stored}
        if unknown:
            stored |= {(r["object_schema"], r["object_name"]): r["fingerprint"]
                       for r in table_digests(unknown).collect()}
        plan = []
        for k in sorted(tables):
            prev = latest.get(k)
            if prev is not None and prev["target_fingerprint"] is not None and stored.get(k) == src[k]["fingerprint"]:
                continue
            version = 1 if prev is None else int(prev["curr_table_version"]) + 1
            plan.append((k, prev, f"{k[0]}_{dated}", version))
        if not plan:
            return log.limit(0)
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            written = pool.map(lambda p: store.write_version(tables[p[0]], p[2], f"{p[0][1]}_{p[3]:06d}"), plan)
            copied = {p[0]: w for p, w in zip(plan, written)}
        cat = {}
        if catalog is not None:
            cat = {(r["object_schema"], r["object_name"]): r for r in catalog.collect()
                   if (r["object_schema"], r["object_name"]) in tables}
        rows = []
        for k, prev, ns, v in plan:
            c = cat.get(k)
            rows.append((k[0], k[1], None, run_ts, prev["curr_schema_name"] if prev else None,
                         int(prev["curr_table_version"]) if prev else None, ns, v,
                         OWN_DIGEST + src[k]["fingerprint"], OWN_DIGEST + copied[k][1],
                         c["last_altered"] if c else run_ts, run_ts, c["bytes"] if c else None,
                         store.version_bytes(ns, f"{k[1]}_{v:06d}"),
                         int(src[k]["row_count"]), copied[k][0], True))
        planned = spark.createDataFrame(rows, (
            "object_schema string, object_name string, request_id long, request_ts timestamp, "
            "prev_schema_name string, prev_table_version int, curr_schema_name string, curr_table_version int, "
            "source_fingerprint string, target_fingerprint string, source_commit_ts timestamp, "
            "target_commit_ts timestamp, source_bytes long, target_bytes long, source_row_count long, "
            "target_row_count long, fingerprint_check boolean"))
        planned = planned.withColumn("request_id", F.xxhash64("object_schema", "object_name", "source_commit_ts"))
        created = create_rows_for(planned, rid, run_ts)
        store.commit_run(created.unionByName(reference_rows(log, planned, rid, run_ts)), rid)
        return store.object_log().filter(F.col("run_id") == rid)

    out = _run(store, "SYNC", body, f"call SYNC tables run {rid}")
    if compact_after and out.limit(1).count():
        compact(spark, store, settings.keep, now=run_ts)
    return out
