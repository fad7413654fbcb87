WITH s AS (SELECT DISTINCT * FROM object_log WHERE action IN ('CREATE', 'REFERENCE')),
d AS (SELECT * FROM object_log WHERE action = 'DROP'),
m AS (SELECT max(target_commit_ts) AS m FROM d),
broken AS (SELECT DISTINCT s.run_id FROM s JOIN d ON d.object_schema = s.object_schema
           AND d.object_name = s.object_name AND d.curr_table_version = s.curr_table_version),
ok AS (SELECT DISTINCT s.run_id FROM s, m
       WHERE s.run_id NOT IN (SELECT run_id FROM broken) AND (m.m IS NULL OR s.target_commit_ts > m.m)),
r AS (SELECT max(run_id) AS run_id FROM ok),
v AS (SELECT DISTINCT curr_table_version FROM s
      WHERE run_id = (SELECT run_id FROM r) AND object_schema = 'MARKETS' AND object_name = 'TRADES_TICK')
SELECT row_key, symbol, as_of, price, qty, note, tags, loc FROM stored_rows
WHERE object_schema = 'MARKETS' AND object_name = 'TRADES_TICK' AND table_version = (SELECT curr_table_version FROM v)
