WITH c AS (SELECT object_schema, object_name, curr_table_version, max(run_id) AS created_run
           FROM object_log WHERE action = 'CREATE' GROUP BY object_schema, object_name, curr_table_version),
u AS (SELECT object_schema, object_name, curr_table_version, min(run_id) AS first_run, max(run_id) AS last_run,
             count(DISTINCT run_id) AS runs
      FROM object_log WHERE action IN ('CREATE', 'REFERENCE') GROUP BY object_schema, object_name, curr_table_version),
d AS (SELECT object_schema, object_name, curr_table_version, min(run_id) AS dropped_run
      FROM object_log WHERE action = 'DROP' GROUP BY object_schema, object_name, curr_table_version)
SELECT c.object_schema, c.object_name, c.curr_table_version, c.created_run, u.first_run, u.last_run, u.runs, d.dropped_run
FROM c
LEFT JOIN u ON u.object_schema = c.object_schema AND u.object_name = c.object_name AND u.curr_table_version = c.curr_table_version
LEFT JOIN d ON d.object_schema = c.object_schema AND d.object_name = c.object_name AND d.curr_table_version = c.curr_table_version
