SELECT t.object_schema AS copy_schema, t.object_name AS copy_name, t.bytes, t.last_altered
FROM target_catalog t
WHERE NOT EXISTS (
  SELECT 1 FROM object_log l
  WHERE l.curr_schema_name = t.object_schema
    AND l.object_name || '_' || CASE WHEN length(CAST(l.curr_table_version AS VARCHAR)) >= 6
                                     THEN CAST(l.curr_table_version AS VARCHAR)
                                     ELSE lpad(CAST(l.curr_table_version AS VARCHAR), 6, '0') END = t.object_name)
