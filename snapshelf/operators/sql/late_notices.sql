WITH w AS (SELECT max(source_commit_ts) AS w FROM object_log),
n AS (SELECT DISTINCT view_name, delivery_version,
             CASE WHEN timezone('US/Eastern', timezone('US/Eastern', ingestion_dt) - INTERVAL 1 HOUR) = ingestion_dt
                  THEN timezone('US/Eastern', ingestion_dt) - INTERVAL 1 HOUR
                  ELSE timezone('US/Eastern', ingestion_dt) END AS ingestion_utc,
             CASE WHEN timezone('US/Eastern', timezone('US/Eastern', notification_dt) - INTERVAL 1 HOUR) = notification_dt
                  THEN timezone('US/Eastern', notification_dt) - INTERVAL 1 HOUR
                  ELSE timezone('US/Eastern', notification_dt) END AS notification_utc
      FROM (SELECT DISTINCT * FROM change_notices))
SELECT n.* FROM n, w WHERE n.ingestion_utc <= w.w AND n.notification_utc > w.w
