WITH newest AS (SELECT max(run_id) AS r FROM object_log WHERE action IN ('CREATE', 'REFERENCE')),
rows AS (SELECT DISTINCT object_schema, object_name, curr_table_version FROM object_log
         WHERE action IN ('CREATE', 'REFERENCE') AND run_id = (SELECT r FROM newest))
SELECT x.object_schema, x.object_name, x.curr_table_version,
       (SELECT max(c.run_id) FROM object_log c WHERE c.action = 'CREATE' AND c.object_schema = x.object_schema
          AND c.object_name = x.object_name AND c.curr_table_version = x.curr_table_version) AS last_create_run
FROM rows x
WHERE NOT EXISTS (SELECT 1 FROM source_catalog s WHERE s.object_schema = x.object_schema AND s.object_name = x.object_name)
