WITH r AS (SELECT max(run_id) AS r FROM object_log
           WHERE action IN ('CREATE', 'REFERENCE') AND run_id <= 1792065600000)
SELECT DISTINCT run_id, object_schema, object_name, curr_schema_name, curr_table_version
FROM object_log WHERE action IN ('CREATE', 'REFERENCE') AND run_id = (SELECT r FROM r)
