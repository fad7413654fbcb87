"""Sync a source that may change meanwhile, so that the run holds one single state of it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshelf.operators.content import object_digests
from snapshelf.plans.store import SnapshotStore
from snapshelf.plans.sync import PLAN_SCHEMA, _copy_profile, _plan, _run, _stored_digests, commit_copies, write_copies
from snapshelf.sources.schemas import CATALOG, OBJECT_KEY


class SourceUnsettled(RuntimeError):
    """The source kept changing for as many rounds as a sync may take."""


def _key(row) -> tuple[str, str]:
    return row["object_schema"], row["object_name"]


def sync_consistent(spark: SparkSession, store: SnapshotStore, read_source: Callable[[], DataFrame], run_ts: dt.datetime,
                    run_id: int | None = None, rounds: int = 10, on_copied: Callable[[int], None] | None = None) -> DataFrame:
    """Copy what changed, compare the source with all copies, copy again what differs, and commit once nothing does.

    ``read_source`` reads the source anew: a long table of object key and payload, whose objects are those with
    rows.  A comparison starts after the last copy was written.  If it finds no difference, no object changed between its
    copy and its comparison, so all copies are the state of the source at the moment in between (unless
    an object changed and changed back within that time).  Copies that were replaced, or whose object is gone or equals its
    latest version again, are removed before the commit.  ``on_copied`` is called with the
    number of each round after its copies.  After ``rounds`` rounds without agreement nothing is committed.

    Returns the run's log rows with ``copies``, how often this sync copied each object (0: not at all).
    Objects of earlier runs that the source no longer has stay in the run with their latest version.
    """
    rid = run_id if run_id is not None else store.next_run_id(run_ts)

    def body(_session: int) -> DataFrame:
        log = store.version_log()
        source = read_source()
        columns = source.columns
        # Of each object: the digest of its latest version in the log, then of its copy in this sync.
        held = {_key(r): r["fingerprint"] for r in _stored_digests(store, log, source).select(*OBJECT_KEY, "fingerprint").collect()}
        copied, plans, profiles = {}, {}, {}
        for done in range(rounds + 1):
            source = read_source()
            if source.columns != columns:
                raise SourceUnsettled("the columns of the source changed during the sync")
            now = {_key(r): r["fingerprint"] for r in object_digests(source).select(*OBJECT_KEY, "fingerprint").collect()}
            unneeded = {k for k in plans if k not in now or now[k] == held.get(k)}
            todo = [k for k, digest in now.items()
                    if digest != (profiles[k]["target_fingerprint"] if k in profiles and k not in unneeded else held.get(k))]
            # Removed together, as each removal writes the other versions of the same folders again.
            outdated = unneeded | (plans.keys() & todo)
            store.replace_unlogged((plans[k]["curr_schema_name"], f"{k[1]}_{plans[k]['curr_table_version']:06d}") for k in outdated)
            for k in unneeded:
                del plans[k], profiles[k]
            if not todo:
                break
            if done == rounds:
                raise SourceUnsettled(f"{len(todo)} objects still changed after {rounds} rounds of copies")
            requests = (spark.createDataFrame(todo, "object_schema string, object_name string")
                        .withColumns({"request_ts": F.lit(run_ts).cast("timestamp"), "request_id": F.xxhash64(*OBJECT_KEY, F.lit(rid))}))
            plan = _plan(requests, log).collect()
            write_copies(store, plan, source, log)
            found = {_key(r): r for r in _copy_profile(store, plan, source, fingerprint=True).collect()}
            for p in plan:
                k = _key(p)
                # An object that lost all its rows since the comparison has a copy without rows.
                profiles[k] = found.get(k) or {"object_schema": k[0], "object_name": k[1], "target_row_count": 0, "target_bytes": 0, "target_fingerprint": None}
                plans[k], copied[k] = p, copied.get(k, 0) + 1
            if on_copied is not None:
                on_copied(done + 1)
        if not plans:
            return store.object_log().limit(0).withColumn("copies", F.lit(0))
        names = [c.split()[0] for c in PLAN_SCHEMA.split(", ")]
        known = lambda k: plans[k].asDict() | {"source_row_count": profiles[k]["target_row_count"], "source_fingerprint": profiles[k]["target_fingerprint"]}
        plan_df = spark.createDataFrame([tuple(known(k)[c] for c in names) for k in plans], PLAN_SCHEMA)
        fields = "object_schema string, object_name string, target_row_count long, target_bytes long, target_fingerprint string"
        prof = spark.createDataFrame([tuple(profiles[k][c.split()[0]] for c in fields.split(", ")) for k in plans], fields)
        out = commit_copies(store, plan_df, prof, source, spark.createDataFrame([], CATALOG), log, rid, run_ts, feed_mode=False)
        counts = spark.createDataFrame([(*k, n) for k, n in copied.items() if k in plans], "object_schema string, object_name string, copies int")
        return out.join(counts, OBJECT_KEY, "left").fillna(0, ["copies"])

    return _run(store, "SYNC", body, f"call SYNC consistent run {rid}")
