SELECT DISTINCT l.object_schema, l.object_name, l.curr_table_version,
       t.object_schema AS copy_schema, t.object_name AS copy_name, t.bytes
FROM object_log l
JOIN target_catalog t
  ON t.object_schema = l.curr_schema_name
 AND t.object_name = l.object_name || '_' || CASE WHEN length(CAST(l.curr_table_version AS VARCHAR)) >= 6
                                                  THEN CAST(l.curr_table_version AS VARCHAR)
                                                  ELSE lpad(CAST(l.curr_table_version AS VARCHAR), 6, '0') END
WHERE l.action = 'DROP'
