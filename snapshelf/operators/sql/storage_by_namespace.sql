WITH live AS (
  SELECT * FROM (SELECT DISTINCT * FROM object_log WHERE action = 'CREATE') c
  WHERE NOT EXISTS (SELECT 1 FROM object_log d WHERE d.action = 'DROP' AND d.object_schema = c.object_schema
                    AND d.object_name = c.object_name AND d.curr_table_version = c.curr_table_version)
  QUALIFY row_number() OVER (PARTITION BY object_schema, object_name, curr_table_version ORDER BY run_id DESC) = 1)
SELECT curr_schema_name, count(*) AS versions, coalesce(sum(target_bytes), 0) AS bytes FROM live GROUP BY curr_schema_name
