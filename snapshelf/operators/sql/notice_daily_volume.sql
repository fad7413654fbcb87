SELECT view_name, CAST(ingestion_dt AS DATE) AS day, count(*) AS notices,
       min(delivery_version) AS min_version, max(delivery_version) AS max_version
FROM (SELECT DISTINCT * FROM change_notices)
GROUP BY view_name, day
