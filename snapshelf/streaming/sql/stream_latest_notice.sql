SELECT view_name, resource_id, delivery_version, ingestion_dt, notification_dt
FROM (SELECT DISTINCT * FROM change_notices
      WHERE view_name IS NOT NULL AND resource_id IS NOT NULL AND delivery_version IS NOT NULL AND ingestion_dt IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY view_name
                           ORDER BY ingestion_dt DESC, notification_dt DESC NULLS LAST, delivery_version DESC) = 1
