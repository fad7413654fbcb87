WITH n AS (SELECT DISTINCT * FROM change_notices
           WHERE ingestion_dt < TIMESTAMP '2026-11-09 00:00:00'
             AND view_name IN (SELECT object_name FROM source_catalog WHERE object_schema = 'FEED_GENERAL')),
top AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY view_name
          ORDER BY ingestion_dt DESC, notification_dt DESC NULLS LAST, delivery_version DESC) = 1)
SELECT 'FEED_GENERAL' AS object_schema, view_name AS object_name, CAST(NULL AS BIGINT) AS bytes,
       CASE WHEN timezone('US/Eastern', timezone('US/Eastern', ingestion_dt) - INTERVAL 1 HOUR) = ingestion_dt
            THEN timezone('US/Eastern', ingestion_dt) - INTERVAL 1 HOUR
            ELSE timezone('US/Eastern', ingestion_dt) END AS request_ts
FROM top
