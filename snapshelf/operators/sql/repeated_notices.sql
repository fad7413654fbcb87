SELECT view_name, delivery_version, resource_id, count(*) AS copies
FROM change_notices
GROUP BY view_name, resource_id, delivery_version, ingestion_dt, notification_dt
HAVING count(*) > 1
