"""DuckDB statements of what some jobs return, over the input tables
registered as views under their names.  They state the result
independently of the Spark code and serve as its reference in tests."""

from __future__ import annotations

from importlib import resources

#: Every job that has a reference statement in this folder.
NAMES = (
    "catalog_inventory", "latest_versions", "fixed_batches", "balanced_buckets", "retained_runs",
    "expired_versions", "empty_namespaces", "leftover_copies", "orphan_copies", "job_status",
    "job_status_begin", "missing_objects", "run_log_search", "object_history", "carried_forward_objects",
    "duplicate_log_rows", "verify_copies", "change_frequency", "top_churn_objects", "schema_daily_changes",
    "storage_by_namespace", "object_growth", "repeated_notices", "notice_daily_volume", "notice_lag_stats",
    "version_lineage", "manifest_diff", "restorable_runs", "published_staleness", "published_mismatch",
    "run_summary", "call_durations", "failure_summary", "reclaimable_by_keep", "row_diff",
    "object_change_summary", "manifest_at", "manifest_as_of_time", "late_notices",
    "changed_objects", "fingerprint_drift", "next_versions", "read_as_of", "snapshot_copy", "load_change_notices",
    "row_history", "log_checkpoint", "column_changes",
)


#: Jobs whose statement covers every column but an open-ended hash, named
#: here with the column the statement leaves out.
WITHOUT_COLUMN = {"feed_latest": "request_id", "feed_bootstrap": "request_id"}


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
