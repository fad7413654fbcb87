"""Laws linking digests, row differences and profiles on the given tables
and on the copy with NULLs and repeated rows."""

import pytest
from snapshelf.plans import jobs


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_equal_digests_exactly_when_rows_equal(spark, data_dir, where):
    root = f"{data_dir}/{where}"
    fps = jobs.object_fingerprints(spark, root).collect()
    differing = {(r[0], r[1]) for r in jobs.row_diff(spark, root).select("object_schema", "object_name").distinct().collect()}
    for r in fps:
        same = r["source_fingerprint"] is not None and r["source_fingerprint"] == r["stored_fingerprint"]
        assert same == ((r["object_schema"], r["object_name"]) not in differing)
    summary = {(r[0], r[1]): r["status"] for r in jobs.object_change_summary(spark, root).collect()}
    for r in fps:
        k = (r["object_schema"], r["object_name"])
        if r["source_fingerprint"] is not None and r["stored_fingerprint"] is not None:
            assert (summary[k] == "same") == (r["source_fingerprint"] == r["stored_fingerprint"])


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_source_profile_digests(spark, data_dir, where):
    root = f"{data_dir}/{where}"
    prof = {(r["object_schema"], r["object_name"]): r for r in jobs.source_profile(spark, root).collect()}
    src = {(r["object_schema"], r["object_name"]): r["source_fingerprint"]
           for r in jobs.object_fingerprints(spark, root).collect()}
    empty = {r["fingerprint"] for k, r in prof.items() if r["row_count"] == 0 and k[0] != "FEED_GENERAL"}
    assert len(empty) <= 1
    for k, r in prof.items():
        assert r["database_name"] == "SHARED_DB"
        if k[0] == "FEED_GENERAL":
            assert r["fingerprint"] is None
        elif r["row_count"] > 0:
            assert r["fingerprint"] == src[k]
        else:
            assert r["fingerprint"] is not None
    targets = {(r[0], r[1]): r["fingerprint"] for r in jobs.target_profile(spark, root).collect()}
    stored = {(r["object_schema"], r["object_name"]): r["stored_fingerprint"]
              for r in jobs.object_fingerprints(spark, root).collect()}
    for k, fp in targets.items():
        assert stored[k] == fp
