SELECT view_name, date_trunc('hour', ingestion_dt) AS window_start, count(*) AS notices
FROM (SELECT DISTINCT * FROM change_notices
      WHERE view_name IS NOT NULL AND resource_id IS NOT NULL AND delivery_version IS NOT NULL AND ingestion_dt IS NOT NULL)
GROUP BY view_name, window_start
