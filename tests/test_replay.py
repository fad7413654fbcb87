"""Replays of retention checked against a plain step-by-step simulation of
the same rules over the collected log."""

from collections import defaultdict

import pytest

from snapshelf.operators.replay import restorable_history
from snapshelf.operators.retention import live_bytes_by_day, retention_replay
from snapshelf.sources.tables import read_table

KEEP = 14
DELAY = 30 * 60 * 1000


def simulate(rows):
    """Day by day: sync S, then compact keeping the newest KEEP sync runs."""
    sync = sorted({r["run_id"] for r in rows if r["action"] in ("CREATE", "REFERENCE")})
    named = defaultdict(set)
    commit = {}
    for r in rows:
        v = (r["object_schema"], r["object_name"], r["curr_table_version"])
        if r["action"] in ("CREATE", "REFERENCE"):
            named[r["run_id"]].add(v)
        if r["action"] == "CREATE":
            commit[v] = max(commit.get(v, r["target_commit_ts"]), r["target_commit_ts"])
    expired, seen, history = {}, set(), {}
    for i, s in enumerate(sync):
        seen |= named[s]
        kept = set().union(*(named[x] for x in sync[max(0, i - KEEP + 1): i + 1]))
        for v in seen - kept:
            if v not in expired:
                expired[v] = s + DELAY
        cut = max((commit[v] for v in expired), default=None)
        ok = [x for x in sync[: i + 1]
              if not (named[x] & set(expired))
              and any(cut is None or (commit.get(v) is not None and _row_ts(rows, x, v) > cut) for v in named[x])]
        history[s] = (len(ok), min(ok) if ok else None)
    return expired, history


def _row_ts(rows, run, v):
    return max(r["target_commit_ts"] for r in rows if r["run_id"] == run and r["action"] in ("CREATE", "REFERENCE")
               and (r["object_schema"], r["object_name"], r["curr_table_version"]) == v)


@pytest.fixture(scope="module")
def log_rows(spark, data_dir):
    log = read_table(spark, f"{data_dir}/sf0.01", "object_log")
    return log, [r.asDict() for r in log.dropDuplicates().collect()]


def test_retention_replay_matches_simulation(spark, log_rows):
    log, rows = log_rows
    expired, _ = simulate([r for r in rows if r["action"] != "DROP"])
    got = {(r[0], r[1], r[2]): r[3] for r in retention_replay(log, KEEP).collect()}
    assert got == expired


def test_restorable_history_matches_simulation(spark, log_rows):
    log, rows = log_rows
    _, history = simulate([r for r in rows if r["action"] != "DROP"])
    got = {r["run_id"]: (r["restorable"], r["oldest"]) for r in restorable_history(log, KEEP).collect()}
    assert got == history


def test_live_bytes_by_day_matches_definition(spark, log_rows):
    log, rows = log_rows
    sync = sorted({r["run_id"] for r in rows if r["action"] in ("CREATE", "REFERENCE")})
    comps = sorted({r["run_id"] for r in rows if r["action"] == "DROP"})
    created, dropped = {}, {}
    for r in rows:
        v = (r["object_schema"], r["object_name"], r["curr_table_version"])
        if r["action"] == "CREATE":
            created[v] = (max(created.get(v, (r["run_id"], 0))[0], r["run_id"]), r["target_bytes"])
        if r["action"] == "DROP":
            dropped[v] = min(dropped.get(v, r["run_id"]), r["run_id"])
    want = {}
    for s in sync:
        nxt = next((c for c in comps if c > s), None)
        live = [b for v, (c, b) in created.items() if c <= s and (v not in dropped or (nxt is not None and dropped[v] > nxt))]
        want[s] = (len(live), sum(live))
    got = {r["run_id"]: (r["versions"], r["bytes"]) for r in live_bytes_by_day(log).collect()}
    assert got == want
