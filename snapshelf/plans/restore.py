"""Making an older run current again, and keeping a second store equal to the first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshelf.functions.timefmt import dated_schema
from snapshelf.functions.fingerprint import empty_digest, grouped_fingerprint
from snapshelf.operators.timetravel import RunNotFound, manifest_rows, restorable_runs
from snapshelf.operators.versions import latest_create, live_versions
from snapshelf.plans.compact import delete_dropped
from snapshelf.plans.store import TAGS, SnapshotStore, dir_token
from snapshelf.plans.sync import OWN_DIGEST, _run
from snapshelf.sources.schemas import OBJECT_KEY, OBJECT_LOG

_VERSION = [*OBJECT_KEY, "curr_schema_name", "curr_table_version"]


def _copy(row, schema: str = "curr_schema_name", version: str = "curr_table_version") -> tuple[str, str]:
    return row[schema], f"{row['object_name']}_{row[version]:06d}"


def _tokens(row, *names: str) -> tuple[str, str]:
    schema, copy = _copy(row, *names)
    return dir_token(schema), dir_token(copy)


def restore_run(spark: SparkSession, store: SnapshotStore, run: int, run_ts: dt.datetime, run_id: int | None = None) -> DataFrame:
    """Commit a new run that serves the same names and rows as the restorable run ``run``.

    Objects whose latest version is another than the one that ``run`` holds get that one's rows as
    a new version; nothing that is stored changes.  Objects that ``run`` doesn't have are
    not part of the new run.  Returns the new run's log rows with the ``restored_version`` of each object.
    """
    rid = run_id if run_id is not None else store.next_run_id(run_ts)

    def body(_session: int) -> DataFrame:
        log = store.object_log()
        if restorable_runs(log).filter(F.col("run_id") == run).isEmpty():
            raise RunNotFound(f"run {run} can't be restored")
        if not log.filter(F.col("run_id") == rid).isEmpty():
            raise ValueError(f"run {rid} is in the log already")
        held = manifest_rows(log, run).select(*OBJECT_KEY, F.col("curr_schema_name").alias("_from"), F.col("curr_table_version").alias("restored_version"))
        latest = latest_create(log).join(held, OBJECT_KEY)
        back = F.col("curr_table_version") != F.col("restored_version")
        names = [*_VERSION, "_from", "restored_version"]
        moved = (latest.filter(back).withColumns({
            "prev_schema_name": F.col("curr_schema_name"), "prev_table_version": F.col("curr_table_version"),
            "curr_schema_name": dated_schema(F.col("object_schema"), F.lit(run_ts).cast("timestamp")),
            "curr_table_version": F.col("curr_table_version") + 1}))
        plan = moved.select(*names).collect()
        store.replace_unlogged(_copy(p) for p in plan)
        store.copy_versions((*_copy(p, "_from", "restored_version"), *_copy(p)) for p in plan)
        # What is known of a restored version's rows holds for its copy too, but for digests from before an erasure.
        profile = [f.name for f in OBJECT_LOG.fields if f.name.startswith(("source_", "target_")) or f.name == "fingerprint_check"]
        of_old = (log.filter(F.col("action") == "CREATE").dropDuplicates(_VERSION)
                  .select(*OBJECT_KEY, F.col("curr_table_version").alias("restored_version"), *profile))
        rewritten = store.rewritten_versions()
        erased = [(*[p[k] for k in OBJECT_KEY], p["restored_version"]) for p in plan if _tokens(p, "_from", "restored_version") in rewritten]
        if erased:
            marks = spark.createDataFrame([(*e, True) for e in erased], "object_schema string, object_name string, restored_version int, _erased boolean")
            of_old = (of_old.join(marks, [*OBJECT_KEY, "restored_version"], "left")
                      .withColumn("target_fingerprint", F.when(F.col("_erased").isNull(), F.col("target_fingerprint"))).drop("_erased"))
        created = (moved.drop(*profile).join(of_old, [*OBJECT_KEY, "restored_version"], "left")
                   .withColumns({"action": F.lit("CREATE"), "request_ts": F.lit(run_ts).cast("timestamp"), "target_commit_ts": F.lit(run_ts).cast("timestamp"),
                                 "request_id": F.xxhash64(*OBJECT_KEY, F.lit(rid))}))
        kept = latest.filter(~back).withColumn("action", F.lit("REFERENCE"))
        rows = created.select(*OBJECT_LOG.names).unionByName(kept.select(*OBJECT_LOG.names))
        store.commit_run(rows.withColumns({"run_id": F.lit(rid).cast("long"), "create_ts": F.lit(run_ts).cast("timestamp")}), rid)
        return store.object_log().filter(F.col("run_id") == rid).join(held.drop("_from"), OBJECT_KEY)

    return _run(store, "RESTORE", body, f"call RESTORE {run} as run {rid}")


def _check(primary: SnapshotStore, replica: SnapshotStore, copied: list) -> dict[tuple[str, str, int], int]:
    """Row counts of copied versions, whose digests must equal those that the primary store logged, or those of its rows if it has none or rows were erased."""
    def digests(store: SnapshotStore, some: list, keyed: bool) -> dict:
        """Row count and digest of each version, those with the same columns in one job."""
        of, out = {_tokens(r): r for r in some}, {}
        for versions, rows in store.read_alike(of):
            columns = [c for c in rows.columns if c not in TAGS]
            if keyed:
                keys = store.spark.createDataFrame([(*v, *[of[v][k] for k in OBJECT_KEY]) for v in versions], ", ".join(f"{c} string" for c in [*TAGS, *OBJECT_KEY]))
                rows, columns = rows.join(F.broadcast(keys), TAGS), [*OBJECT_KEY, *columns]
            nothing = store.spark.range(1).select(empty_digest(rows.schema, columns)).first()[0]
            found = {(d[0], d[1]): (d["row_count"], OWN_DIGEST + d["fingerprint"]) for d in grouped_fingerprint(rows, TAGS, columns).collect()}
            out |= {v: found.get(v, (0, OWN_DIGEST + nothing)) for v in versions}
        return out

    name = _tokens
    found = digests(replica, copied, keyed=True)
    # Stores of separate tables log digests without the object's key; other tools log their own.
    rest = [r for r in copied if found[name(r)][1] != r["target_fingerprint"]]
    plain = digests(replica, rest, keyed=False)
    rest = [r for r in rest if plain[name(r)][1] != r["target_fingerprint"]]
    rewritten = primary.rewritten_versions() if rest else ()
    there = digests(primary, [r for r in rest if not (r["target_fingerprint"] or "").startswith(OWN_DIGEST) or name(r) in rewritten], keyed=False)
    if bad := [name(r) for r in rest if there.get(name(r)) != plain[name(r)]]:
        raise RuntimeError(f"copied versions differ from the primary store: {bad[:5]}")
    return {(*[r[k] for k in OBJECT_KEY], r["curr_table_version"]): found[name(r)][0] for r in copied}


def replicate(spark: SparkSession, primary: SnapshotStore, replica: SnapshotStore) -> DataFrame:
    """Bring ``replica`` up to date with ``primary``, moving only the versions it lacks.

    Versions are copied and checked first, then both logs are taken over, and at last dropped
    versions are deleted, so the replica's log never names a live version that it lacks, and a
    stopped replication can be run again.  Returns one row per version that was added
    (``COPY``, with its rows) or removed (``DELETE``).
    """
    def body(_session: int) -> DataFrame:
        log, mine = primary.object_log(), replica.object_log()
        there, here = live_versions(log), live_versions(mine)
        new = there.join(here.select(*_VERSION), _VERSION, "left_anti").select(*_VERSION, "target_fingerprint").collect()
        gone = here.join(there.select(*_VERSION), _VERSION, "left_anti").select(*_VERSION).collect()
        replica.replace_unlogged(_copy(r) for r in new)
        replica.copy_versions(((*_copy(r), *_copy(r)) for r in new), primary)
        counts = _check(primary, replica, new)
        replica.add_runs(log.join(mine.select("run_id").distinct(), "run_id", "left_anti"),
                         primary.run_log().join(replica.run_log().select("id"), "id", "left_anti"))
        delete_dropped(spark, replica)
        rows = [(*r[:4], "COPY", counts[r[0], r[1], r[3]]) for r in new] + [(*r[:4], "DELETE", None) for r in gone]
        return spark.createDataFrame(rows, "object_schema string, object_name string, curr_schema_name string, curr_table_version int, change string, row_count long")

    return _run(replica, "REPLICATE", body, f"call REPLICATE {primary.root}")
