WITH p AS (SELECT max(run_id) AS p FROM published_views),
e AS (SELECT DISTINCT object_schema AS view_schema, object_name AS view_name, curr_schema_name AS expected_schema,
             object_name || '_' || CASE WHEN length(CAST(curr_table_version AS VARCHAR)) >= 6
                                        THEN CAST(curr_table_version AS VARCHAR)
                                        ELSE lpad(CAST(curr_table_version AS VARCHAR), 6, '0') END AS expected_table
      FROM object_log WHERE action IN ('CREATE', 'REFERENCE') AND run_id = (SELECT p FROM p))
SELECT v.view_schema, v.view_name, v.run_id, v.base_schema, v.base_table, e.expected_schema, e.expected_table
FROM published_views v LEFT JOIN e ON e.view_schema = v.view_schema AND e.view_name = v.view_name
WHERE v.run_id <> (SELECT p FROM p) OR v.base_schema IS DISTINCT FROM e.expected_schema
   OR v.base_table IS DISTINCT FROM e.expected_table
