"""Retention and run addressing on small hand-made logs."""

import datetime as dt

import pytest

from snapshelf.operators.retention import drop_records, expired_versions, retained_runs
from snapshelf.sources.schemas import OBJECT_LOG

UTC = dt.timezone.utc


def log_row(run, name, version, action="CREATE"):
    vals = {f.name: None for f in OBJECT_LOG.fields}
    vals.update(run_id=run, request_id=run * 10 + version, object_schema="S", object_name=name, action=action,
                curr_schema_name=f"S_{run}", curr_table_version=version,
                target_commit_ts=dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=run // 1000))
    return tuple(vals[f.name] for f in OBJECT_LOG.fields)


@pytest.fixture()
def hidden_intact(spark):
    # Run 1000 holds only nation, run 2000 adds orders, run 3000 changes orders.
    rows = [log_row(1000, "nation", 1),
            log_row(2000, "nation", 1, "REFERENCE"), log_row(2000, "orders", 1),
            log_row(3000, "nation", 1, "REFERENCE"), log_row(3000, "orders", 2)]
    return spark.createDataFrame(rows, OBJECT_LOG)


def test_keep_must_be_positive(spark, hidden_intact):
    with pytest.raises(ValueError):
        retained_runs(hidden_intact, 0)
