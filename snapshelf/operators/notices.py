"""Reports over provider notifications: repeats, lateness and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshelf.functions.timefmt import ntz_seconds_between, wall_to_utc
from snapshelf.operators.feeds import log_watermark

NOTICE_COLUMNS = ["view_name", "resource_id", "delivery_version", "ingestion_dt", "notification_dt"]


def repeated_notices(notices: DataFrame) -> DataFrame:
    """Notifications delivered more than once (all five columns equal, NULLs
    equal), with the number of copies."""
    return (notices.groupBy(*NOTICE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
                   .filter(F.col("copies") > 1)
                   .select("view_name", "delivery_version", "resource_id", "copies"))


def late_notices(notices: DataFrame, object_log: DataFrame, zone: str) -> DataFrame:
    """Distinct notices ingested at or before the log's high-water mark but
    notified after it: an incremental sync with a watermark skips them."""
    rows = notices.dropDuplicates(NOTICE_COLUMNS).select(
        "view_name", "delivery_version",
        wall_to_utc(F.col("ingestion_dt"), zone).alias("ingestion_utc"),
        wall_to_utc(F.col("notification_dt"), zone).alias("notification_utc"))
    return (rows.crossJoin(F.broadcast(log_watermark(object_log)))
                .filter((F.col("ingestion_utc") <= F.col("_w")) & (F.col("notification_utc") > F.col("_w")))
                .drop("_w"))


def _lags(notices: DataFrame) -> DataFrame:
    return notices.dropDuplicates(NOTICE_COLUMNS).withColumn(
        "lag", ntz_seconds_between(F.col("ingestion_dt"), F.col("notification_dt")))


def notice_lag_stats(notices: DataFrame) -> DataFrame:
    """Per object: distinct notices, missing and negative lags, min/avg/max lag
    in seconds (wall-clock difference).  The average is one division of whole
    microseconds, so it does not depend on the order of rows."""
    micros = F.round(F.col("lag") * 1_000_000).cast("long")
    return _lags(notices).groupBy("view_name").agg(
        F.count(F.lit(1)).alias("notices"),
        F.count_if(F.col("notification_dt").isNull()).alias("missing"),
        F.count_if(F.col("lag") < 0).alias("negative"),
        F.min("lag").alias("min_lag"), (F.sum(micros) / F.count("lag") / 1_000_000).alias("avg_lag"), F.max("lag").alias("max_lag"))


def notice_lag_quantiles(notices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per object with lags: nearest-rank p50, p90, p99 of the lag.

    ``percentile_approx`` keeps a bounded summary per group (partial
    aggregation, no sort of the group); with ``accuracy`` 10000 its rank error is
    at most n/10000, so groups of up to 100 lags are exact.
    """
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (_lags(notices).filter(F.col("lag").isNotNull()).groupBy("view_name")
                .agg(F.count(F.lit(1)).alias("lags"), q.alias("_q"))
                .select("view_name", "lags", F.col("_q")[0].alias("p50"),
                        F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def notice_daily_volume(notices: DataFrame) -> DataFrame:
    """Per object and provider day (wall clock): distinct notices and the
    delivery versions they span."""
    return (notices.dropDuplicates(NOTICE_COLUMNS)
                   .groupBy("view_name", F.to_date("ingestion_dt").alias("day"))
                   .agg(F.count(F.lit(1)).alias("notices"),
                        F.min("delivery_version").alias("min_version"),
                        F.max("delivery_version").alias("max_version")))
