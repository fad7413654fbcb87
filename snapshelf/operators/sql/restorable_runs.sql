WITH s AS (SELECT DISTINCT * FROM object_log WHERE action IN ('CREATE', 'REFERENCE')),
d AS (SELECT * FROM object_log WHERE action = 'DROP'),
m AS (SELECT max(target_commit_ts) AS m FROM d),
broken AS (SELECT DISTINCT s.run_id FROM s JOIN d ON d.object_schema = s.object_schema
           AND d.object_name = s.object_name AND d.curr_table_version = s.curr_table_version),
ok AS (SELECT s.run_id, s.target_commit_ts FROM s, m
       WHERE s.run_id NOT IN (SELECT run_id FROM broken) AND (m.m IS NULL OR s.target_commit_ts > m.m)),
per AS (SELECT run_id, min(target_commit_ts) AS min_commit_ts, max(target_commit_ts) AS max_commit_ts
        FROM ok GROUP BY run_id)
SELECT run_id, CAST(1 - row_number() OVER (ORDER BY run_id DESC) AS INTEGER) AS relative_id, min_commit_ts, max_commit_ts
FROM per
