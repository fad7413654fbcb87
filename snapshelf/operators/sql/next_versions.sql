WITH n AS (SELECT DISTINCT * FROM change_notices WHERE ingestion_dt >= TIMESTAMP '2026-11-09 00:00:00'),
top AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY view_name
          ORDER BY ingestion_dt DESC, notification_dt DESC NULLS LAST, delivery_version DESC) = 1),
req AS (SELECT 'FEED_GENERAL' AS object_schema, view_name AS object_name,
               CASE WHEN timezone('US/Eastern', timezone('US/Eastern', ingestion_dt) - INTERVAL 1 HOUR) = ingestion_dt
                    THEN timezone('US/Eastern', ingestion_dt) - INTERVAL 1 HOUR
                    ELSE timezone('US/Eastern', ingestion_dt) END AS request_ts
        FROM top),
lv AS (SELECT object_schema, object_name, curr_schema_name, curr_table_version, target_bytes
       FROM (SELECT DISTINCT * FROM object_log WHERE action = 'CREATE')
       QUALIFY row_number() OVER (PARTITION BY object_schema, object_name ORDER BY curr_table_version DESC, run_id DESC) = 1)
SELECT r.object_schema, r.object_name, r.request_ts, lv.curr_schema_name, lv.curr_table_version,
       r.object_schema || '_' || strftime(timezone('UTC', r.request_ts), '%Y_%m_%d') AS next_schema_name,
       CAST(coalesce(lv.curr_table_version + 1, 1) AS INTEGER) AS next_table_version,
       coalesce(c.bytes, lv.target_bytes) AS bytes, c.row_count, c.last_altered
FROM req r
JOIN source_catalog c ON c.object_schema = r.object_schema AND c.object_name = r.object_name
                     AND c.object_schema <> 'INFORMATION_SCHEMA'
LEFT JOIN lv ON lv.object_schema = r.object_schema AND lv.object_name = r.object_name
