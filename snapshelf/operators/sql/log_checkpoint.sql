WITH runs AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS n
              FROM (SELECT DISTINCT run_id FROM object_log WHERE action IN ('CREATE', 'REFERENCE'))),
named AS (SELECT DISTINCT object_schema, object_name, curr_schema_name, curr_table_version, run_id
          FROM object_log WHERE action IN ('CREATE', 'REFERENCE')),
islands AS (SELECT named.*, n - row_number() OVER (PARTITION BY object_schema, object_name, curr_schema_name, curr_table_version ORDER BY n) AS island
            FROM named JOIN runs USING (run_id)),
drops AS (SELECT object_schema, object_name, curr_schema_name, curr_table_version, min(run_id) AS dropped_run
          FROM object_log WHERE action = 'DROP' GROUP BY ALL)
SELECT object_schema, object_name, curr_schema_name, curr_table_version,
       min(run_id) AS from_run, max(run_id) AS to_run, any_value(dropped_run) AS dropped_run
FROM islands LEFT JOIN drops USING (object_schema, object_name, curr_schema_name, curr_table_version)
GROUP BY object_schema, object_name, curr_schema_name, curr_table_version, island
