"""Which version each object has, which objects must be copied, and the log
rows that record a run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshelf.functions.fingerprint import empty_digest
from snapshelf.functions.ordering import global_positions, top_per_key
from snapshelf.functions.timefmt import dated_schema
from snapshelf.sources.schemas import OBJECT_KEY, OBJECT_LOG
from snapshelf.sources.tables import user_objects

VERSION_KEY = OBJECT_KEY + ["curr_table_version"]


def distinct_log(object_log: DataFrame) -> DataFrame:
    """The log with exact repeats (a retried commit) counted once."""
    return object_log.dropDuplicates()


def create_rows(object_log: DataFrame) -> DataFrame:
    """One ``CREATE`` row per version (exact repeats once; if a version was
    logged twice with different values, the later run's row wins)."""
    rows = object_log.filter(F.col("action") == "CREATE")
    return top_per_key(rows, VERSION_KEY, [F.col("run_id")])


def sync_rows(object_log: DataFrame) -> DataFrame:
    """Rows of sync runs (``CREATE`` and ``REFERENCE``), repeats once."""
    return distinct_log(object_log.filter(F.col("action").isin("CREATE", "REFERENCE")))


def dropped_versions(object_log: DataFrame) -> DataFrame:
    """Distinct versions that have a ``DROP`` row, with the drop run."""
    return (object_log.filter(F.col("action") == "DROP")
                      .groupBy(*VERSION_KEY).agg(F.min("run_id").alias("dropped_run")))


def live_versions(object_log: DataFrame) -> DataFrame:
    """``CREATE`` rows of versions without a ``DROP`` row."""
    return create_rows(object_log).join(dropped_versions(object_log).select(*VERSION_KEY),
                                        VERSION_KEY, "left_anti")


def latest_create(object_log: DataFrame) -> DataFrame:
    """The full ``CREATE`` row of each object's highest version.  ``DROP`` rows
    do not hide a version: a dropped latest version is still latest."""
    return top_per_key(create_rows(object_log), OBJECT_KEY, [F.col("curr_table_version")])


def latest_versions(object_log: DataFrame) -> DataFrame:
    """Highest version of each object with its location, size and digest."""
    return latest_create(object_log).select(
        *OBJECT_KEY, "curr_schema_name", "curr_table_version", "target_bytes", "target_fingerprint")


def changed_objects(catalog: DataFrame, source_digests: DataFrame, stored_digests: DataFrame,
                    object_log: DataFrame, empty: F.Column | None = None, positions: bool = True) -> DataFrame:
    """Source objects a full sync must copy, with the reason, largest first.

    ``source_digests``: ``(object_schema, object_name, fingerprint)`` of the
    current source content; ``stored_digests``: ``(object_schema, object_name,
    table_version, fingerprint)`` of stored versions.  ``empty`` is the digest
    of an object without rows.  Reasons: ``new`` (never copied),
    ``no_fingerprint`` (latest copy has no recorded digest, e.g. a feed copy),
    ``changed`` (content digests differ).  ``positions`` adds the 1-based
    rank by size (largest first; NULL sizes last).
    """
    latest = latest_versions(object_log)
    src = source_digests.select(*OBJECT_KEY, F.col("fingerprint").alias("_src_fp"))
    tgt = stored_digests.select(*OBJECT_KEY, F.col("table_version").alias("curr_table_version"),
                                F.col("fingerprint").alias("_tgt_fp"))
    empty_fp = empty if empty is not None else F.lit(None).cast("string")
    rows = (user_objects(catalog).select(*OBJECT_KEY, "bytes")
            .join(latest, OBJECT_KEY, "left")
            .join(src, OBJECT_KEY, "left")
            .join(tgt, OBJECT_KEY + ["curr_table_version"], "left"))
    reason = (F.when(F.col("curr_table_version").isNull(), F.lit("new"))
               .when(F.col("target_fingerprint").isNull(), F.lit("no_fingerprint"))
               .when(F.coalesce("_src_fp", empty_fp) != F.coalesce("_tgt_fp", empty_fp), F.lit("changed")))
    picked = rows.select(*OBJECT_KEY, reason.alias("reason"), "bytes").filter(F.col("reason").isNotNull())
    if not positions:
        return picked
    ordered = global_positions(picked, [F.col("bytes").desc_nulls_last(), F.col("object_schema").asc(),
                                        F.col("object_name").asc()])
    return ordered.select(*OBJECT_KEY, "reason", "bytes", F.col("position").cast("int").alias("position"))


def fingerprint_drift(catalog: DataFrame, source_digests: DataFrame, stored_digests: DataFrame,
                      object_log: DataFrame, empty: F.Column | None = None) -> DataFrame:
    """Objects whose source content differs from their latest stored version
    although the catalog's ``last_altered`` is not later than the source
    commit time that copy recorded: providers that rewrite tables without
    touching the catalog, which a feed- or catalog-driven sync never sees.

    Digests are taken as in :func:`changed_objects`; ``empty`` is the digest
    of an object without rows.  Objects never copied are not listed.
    """
    latest = latest_create(object_log).select(*OBJECT_KEY, "curr_table_version", "source_commit_ts")
    src = source_digests.select(*OBJECT_KEY, F.col("fingerprint").alias("_src_fp"))
    tgt = stored_digests.select(*OBJECT_KEY, F.col("table_version").alias("curr_table_version"),
                                F.col("fingerprint").alias("_tgt_fp"))
    empty_fp = empty if empty is not None else F.lit(None).cast("string")
    listed = user_objects(catalog).select(*OBJECT_KEY, "last_altered", "bytes").distinct()
    rows = (listed.join(latest, OBJECT_KEY, "inner")
            .filter(F.col("last_altered") <= F.col("source_commit_ts"))
            .join(src, OBJECT_KEY, "left")
            .join(tgt, OBJECT_KEY + ["curr_table_version"], "left"))
    drifted = F.coalesce("_src_fp", empty_fp) != F.coalesce("_tgt_fp", empty_fp)
    return rows.filter(drifted).select(*OBJECT_KEY, "curr_table_version", "source_commit_ts",
                                       "last_altered", "bytes")


def next_versions(requests: DataFrame, catalog: DataFrame, object_log: DataFrame) -> DataFrame:
    """Plan each request: current location, next version and dated schema.

    Requests for objects absent from the catalog are dropped.  ``bytes`` is
    the catalog's size, else the last copy's (a cost estimate only).
    """
    latest = latest_versions(object_log)
    cat = catalog.select(*OBJECT_KEY, F.col("bytes").alias("_cat_bytes"), "row_count", "last_altered")
    return (requests.select(*OBJECT_KEY, "request_ts")
            .join(cat, OBJECT_KEY, "inner")
            .join(latest, OBJECT_KEY, "left")
            .select(*OBJECT_KEY, "request_ts", "curr_schema_name", "curr_table_version",
                    dated_schema(F.col("object_schema"), F.col("request_ts")).alias("next_schema_name"),
                    F.coalesce(F.col("curr_table_version") + 1, F.lit(1)).cast("int").alias("next_table_version"),
                    F.coalesce("_cat_bytes", "target_bytes").alias("bytes"),
                    "row_count", "last_altered"))


def reference_rows(object_log: DataFrame, copied: DataFrame, run_id: int, now: dt.datetime) -> DataFrame:
    """``REFERENCE`` rows of a run: every known object not in ``copied`` keeps
    its latest version, repeating that version's ``CREATE`` request and
    profile."""
    latest = latest_create(object_log)
    kept = latest.join(copied.select(*OBJECT_KEY), OBJECT_KEY, "left_anti")
    return kept.select(*[
        F.lit(run_id).cast("long").alias("run_id") if c == "run_id" else
        F.lit("REFERENCE").alias("action") if c == "action" else
        F.lit(now).cast("timestamp").alias("create_ts") if c == "create_ts" else
        F.col(c) for c in OBJECT_LOG.names])


def create_rows_for(plan: DataFrame, run_id: int, now: dt.datetime) -> DataFrame:
    """``CREATE`` rows from a copy plan with profile columns; missing profile
    columns are NULL."""
    have = set(plan.columns)

    def col(name: str, dtype: str) -> F.Column:
        return (F.col(name) if name in have else F.lit(None)).cast(dtype).alias(name)

    out = []
    for f in OBJECT_LOG.fields:
        if f.name == "run_id":
            out.append(F.lit(run_id).cast("long").alias("run_id"))
        elif f.name == "action":
            out.append(F.lit("CREATE").alias("action"))
        elif f.name == "create_ts":
            out.append(F.lit(now).cast("timestamp").alias("create_ts"))
        else:
            out.append(col(f.name, f.dataType.simpleString()))
    return plan.select(*out)


def run_manifest(object_log: DataFrame, copies: DataFrame, run_id: int, now: dt.datetime) -> DataFrame:
    """Complete log rows of a new run: ``CREATE`` for each planned copy and
    ``REFERENCE`` for every other known object.  Empty when nothing is copied:
    a run without copies gets no run id.

    ``copies`` holds the key, ``request_id``, ``request_ts``, ``prev_*`` and
    ``curr_*`` columns and any profile columns known.
    """
    created = create_rows_for(copies, run_id, now)
    refs = reference_rows(object_log, copies, run_id, now)
    # A global count is exactly one row; keep it only when there are copies.
    has_copies = copies.agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 0).select()
    return created.unionByName(refs.crossJoin(F.broadcast(has_copies)))


def plan_copies(changed: DataFrame, requests: DataFrame, object_log: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Copy plan for changed objects: request, previous and next location."""
    latest = latest_versions(object_log).select(
        *OBJECT_KEY, F.col("curr_schema_name").alias("prev_schema_name"),
        F.col("curr_table_version").alias("prev_table_version"))
    return (changed.select(*OBJECT_KEY)
            .join(requests.select(*OBJECT_KEY, "request_id", "request_ts"), OBJECT_KEY, "left")
            .join(latest, OBJECT_KEY, "left")
            .select(*OBJECT_KEY, "request_id",
                    F.coalesce("request_ts", F.lit(run_ts).cast("timestamp")).alias("request_ts"),
                    "prev_schema_name", "prev_table_version",
                    dated_schema(F.col("object_schema"), F.lit(run_ts).cast("timestamp")).alias("curr_schema_name"),
                    F.coalesce(F.col("prev_table_version") + 1, F.lit(1)).cast("int").alias("curr_table_version")))


def empty_fingerprint_like(df: DataFrame, columns: list[str]) -> F.Column:
    """Digest of an object with no rows over ``columns`` of ``df``."""
    return empty_digest(df.schema, columns)
