"""Jobs without a fixed result, checked against brute-force versions of the
same rules, held-out history or exact laws."""

import datetime as dt
import math
from collections import defaultdict
from zoneinfo import ZoneInfo

import duckdb
from pyspark.sql import functions as F

from snapshelf.operators.content import approx_distinct_rows
from snapshelf.operators.models import _nonnegative_fit, next_change_forecast, worker_copies
from snapshelf.operators.notices import notice_lag_quantiles
from snapshelf.operators.replay import feed_replay
from snapshelf.plans import jobs
from snapshelf.sources.tables import read_table


def test_copy_model_matches_brute_force_fit(spark, sf001):
    data = worker_copies(read_table(spark, sf001, "run_log"), read_table(spark, sf001, "due_partitions"),
                         read_table(spark, sf001, "object_log")).toPandas()
    x = data[["objects", "gb"]].to_numpy()
    y = data["seconds"].to_numpy()
    want = _nonnegative_fit(x.T @ x, x.T @ y)
    got = jobs.copy_duration_model(spark, sf001).collect()[0]
    assert got["partitions"] == len(data)
    assert math.isclose(got["seconds_per_object"], want[0], rel_tol=1e-9, abs_tol=1e-9)
    assert math.isclose(got["seconds_per_gb"], want[1], rel_tol=1e-9, abs_tol=1e-9)
    # The non-negative fit is no worse than any single non-negative feature.
    for i in range(2):
        b = max(0.0, float((x[:, i] @ y) / (x[:, i] @ x[:, i])))
        assert ((y - x @ want) ** 2).sum() <= ((y - b * x[:, i]) ** 2).sum() + 1e-6


def test_forecast_beats_constant_rate_on_held_out_run(spark, sf001):
    log = read_table(spark, sf001, "object_log")
    runs = sorted(r[0] for r in log.filter(F.col("action").isin("CREATE", "REFERENCE"))
                  .select("run_id").distinct().collect())
    last = runs[-1]
    history = log.filter(F.col("run_id") < last)
    changed = {(r[0], r[1]) for r in log.filter((F.col("run_id") == last) & (F.col("action") == "CREATE"))
               .select("object_schema", "object_name").collect()}
    # Today's catalog knows changes made after the held-out run; score the
    # history-based part alone with a catalog that reports no change.
    old_catalog = read_table(spark, sf001, "source_catalog").withColumn(
        "last_altered", F.lit(dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp"))
    logged = history.select("object_schema", "object_name").distinct()
    fc = next_change_forecast(history, old_catalog.join(logged, ["object_schema", "object_name"], "left_semi")).collect()
    truth = [1.0 if (r["object_schema"], r["object_name"]) in changed else 0.0 for r in fc]
    rate = sum(truth) / len(truth)
    model = sum((r["p_change"] - t) ** 2 for r, t in zip(fc, truth)) / len(fc)
    constant = sum((rate - t) ** 2 for t in truth) / len(truth)
    assert model <= constant
    assert sorted(r["priority"] for r in fc) == list(range(1, len(fc) + 1))


def _brute_feed_replay(rows, listed, zone="US/Eastern", hour=6):
    tz = ZoneInfo(zone)

    def to_utc(w):
        # fold=0 picks the earlier instant of a repeated wall-clock hour.
        return w.replace(tzinfo=tz, fold=0).astimezone(dt.timezone.utc).replace(tzinfo=None)

    def sync_of(t):
        u = t - dt.timedelta(hours=hour)
        d = dt.datetime(u.year, u.month, u.day)
        return (d if u == d else d + dt.timedelta(days=1)) + dt.timedelta(hours=hour)

    by = defaultdict(list)
    for r in set(rows):
        view, res, ver, ing, note = r
        if None in (view, res, ver, ing) or view not in listed:
            continue
        by[(view, sync_of(to_utc(note if note is not None else ing)))].append(r)
    out, best = [], {}
    for view, day in sorted(by):
        top = max(by[(view, day)], key=lambda r: (r[3], r[4] is not None, r[4] or dt.datetime.min, r[2]))
        k = (top[3], top[4] is not None, top[4] or dt.datetime.min, top[2])
        if view in best and k <= best[view]:
            continue
        best[view] = k
        out.append((view, day, to_utc(top[3]), len(by[(view, day)])))
    versions, res = defaultdict(int), set()
    for view, day, req, n in out:
        versions[view] += 1
        res.add((view, versions[view], day, req, n))
    return res


def test_feed_replay_matches_brute_force(spark, sf001):
    notices = read_table(spark, sf001, "change_notices")
    cat = read_table(spark, sf001, "source_catalog")
    listed = {r[0] for r in cat.filter(F.col("object_schema") == "FEED_GENERAL").select("object_name").collect()}
    want = _brute_feed_replay([tuple(r) for r in notices.collect()], listed)
    got = {(r["object_name"], r["table_version"],
            dt.datetime.fromtimestamp(r["run_id"] / 1000, dt.timezone.utc).replace(tzinfo=None),
            r["request_ts"], r["notices"])
           for r in feed_replay(notices, cat, "US/Eastern", "FEED_GENERAL").collect()}
    assert got == want


def test_approx_distinct_rows_within_bounds(spark, sf001):
    got = {(r[0], r[1]): (r[2], r[3]) for r in approx_distinct_rows(read_table(spark, sf001, "source_rows")).collect()}
    con = duckdb.connect()
    exact = {(r[0], r[1]): (r[2], r[3]) for r in con.execute(
        f"SELECT object_schema, object_name, count(*), count(DISTINCT (row_key, symbol, as_of, price, qty, note, tags, loc)) "
        f"FROM (SELECT DISTINCT * FROM '{sf001}/source_rows.parquet') x GROUP BY ALL").fetchall()}
    rows = {(r[0], r[1]): r[2] for r in con.execute(
        f"SELECT object_schema, object_name, count(*) FROM '{sf001}/source_rows.parquet' GROUP BY ALL").fetchall()}
    assert set(got) == set(rows)
    ok = 0
    for k, (n, est) in got.items():
        assert n == rows[k] and est <= n
        true = exact[k][1]
        if n < 1000:
            assert est == true
        ok += abs(est - true) <= 0.05 * true
    assert ok >= 0.95 * len(got)


def test_lag_quantiles_are_observed_nearest_rank_values(spark, sf001):
    notices = read_table(spark, sf001, "change_notices")
    lags = defaultdict(list)
    for r in notices.dropDuplicates().collect():
        if r["notification_dt"] is not None:
            lags[r["view_name"]].append((r["notification_dt"] - r["ingestion_dt"]).total_seconds())
    for r in notice_lag_quantiles(notices).collect():
        xs = sorted(lags[r["view_name"]])
        n = len(xs)
        assert r["lags"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in xs
            exact = xs[max(0, math.ceil(q * n) - 1)]
            if n <= 100:
                assert v == exact
            else:
                rank = xs.index(v) + 1
                assert abs(rank - q * n) <= 0.01 * n + xs.count(v)
