"""Jobs that read wall clocks, dates or sync hours give the same answer
whatever the session time zone."""

import datetime as dt

import pytest

from snapshelf.plans import jobs

ZONE_SENSITIVE = ["feed_latest", "feed_bootstrap", "late_notices", "next_versions", "notice_daily_volume",
                  "notice_lag_stats", "schema_daily_changes", "failure_summary", "feed_replay"]


def norm(v):
    if isinstance(v, dt.datetime):
        return v.timestamp() if v.tzinfo else v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    return repr(v)


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_same_answer_in_another_session_zone(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    answers = []
    try:
        for zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = getattr(jobs, name)(spark, sf001).collect()
            answers.append(sorted(tuple(norm(v) for v in r) for r in rows))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert answers[0] == answers[1]
