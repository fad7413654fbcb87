SELECT DISTINCT view_name, resource_id, delivery_version, ingestion_dt, notification_dt FROM change_notices
WHERE view_name IS NOT NULL AND resource_id IS NOT NULL AND delivery_version IS NOT NULL AND ingestion_dt IS NOT NULL
