WITH live AS (
  SELECT DISTINCT c.curr_schema_name FROM object_log c
  WHERE c.action = 'CREATE'
    AND NOT EXISTS (SELECT 1 FROM object_log d WHERE d.action = 'DROP' AND d.object_schema = c.object_schema
                    AND d.object_name = c.object_name AND d.curr_table_version = c.curr_table_version))
SELECT DISTINCT object_schema FROM target_catalog t
WHERE NOT EXISTS (SELECT 1 FROM live WHERE live.curr_schema_name = t.object_schema)
