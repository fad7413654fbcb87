WITH s AS (SELECT DISTINCT run_id, object_schema, object_name, curr_table_version FROM object_log
           WHERE action IN ('CREATE', 'REFERENCE')),
a AS (SELECT object_schema, object_name, curr_table_version AS version_a FROM s WHERE run_id = 1794722400000),
b AS (SELECT object_schema, object_name, curr_table_version AS version_b FROM s WHERE run_id = (SELECT max(run_id) FROM s))
SELECT coalesce(a.object_schema, b.object_schema) AS object_schema, coalesce(a.object_name, b.object_name) AS object_name,
       version_a, version_b,
       CASE WHEN version_a IS NULL THEN 'added' WHEN version_b IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM a FULL JOIN b ON a.object_schema = b.object_schema AND a.object_name = b.object_name
WHERE version_a IS DISTINCT FROM version_b
