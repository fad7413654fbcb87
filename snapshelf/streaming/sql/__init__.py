"""DuckDB statements of the final tables of the streaming jobs: what a
stream that has processed every input row holds."""

from __future__ import annotations

from importlib import resources

NAMES = ("stream_notice_ingest", "stream_latest_notice", "stream_notice_counts", "stream_job_status")


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
