WITH l AS (SELECT DISTINCT * FROM object_log),
per AS (SELECT run_id,
               count(*) FILTER (WHERE action = 'CREATE') AS created,
               count(*) FILTER (WHERE action = 'REFERENCE') AS referenced,
               count(*) FILTER (WHERE action = 'CREATE' AND curr_table_version = 1) AS first_seen,
               coalesce(sum(target_bytes) FILTER (WHERE action = 'CREATE'), 0) AS copied_bytes,
               coalesce(sum(target_bytes), 0) AS total_bytes
        FROM l WHERE action IN ('CREATE', 'REFERENCE') GROUP BY run_id),
comp AS (SELECT run_id, count(*) AS n FROM l WHERE action = 'DROP' GROUP BY run_id),
nxt AS (SELECT p.run_id, (SELECT min(q.run_id) FROM per q WHERE q.run_id > p.run_id) AS next_sync FROM per p),
fc AS (SELECT nxt.run_id,
              (SELECT c.n FROM comp c WHERE c.run_id > nxt.run_id AND (nxt.next_sync IS NULL OR c.run_id < nxt.next_sync)
               ORDER BY c.run_id LIMIT 1) AS dropped
       FROM nxt)
SELECT per.run_id, created, referenced, first_seen, copied_bytes, total_bytes,
       CASE WHEN total_bytes = 0 THEN NULL ELSE 1 - copied_bytes / total_bytes END AS saved_share,
       coalesce(fc.dropped, 0) AS dropped
FROM per JOIN fc ON fc.run_id = per.run_id
