SELECT view_name, count(*) AS notices, count(*) FILTER (WHERE notification_dt IS NULL) AS missing,
       count(*) FILTER (WHERE lag < 0) AS negative, min(lag) AS min_lag, sum(micros)::DOUBLE / count(lag) / 1e6 AS avg_lag, max(lag) AS max_lag
FROM (SELECT *, date_diff('microsecond', ingestion_dt, notification_dt) AS micros, micros / 1e6 AS lag
      FROM (SELECT DISTINCT * FROM change_notices))
GROUP BY view_name
