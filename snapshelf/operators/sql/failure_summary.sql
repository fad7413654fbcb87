WITH c AS (
  SELECT b.method, b.create_ts AS begin_ts, coalesce(o.status, 'RUNNING') AS outcome
  FROM run_log b
  LEFT JOIN LATERAL (
    SELECT x.status FROM run_log x
    WHERE x.session_id = b.session_id AND x.method = b.method AND x.status IN ('END', 'FAILURE')
      AND x.create_ts >= b.create_ts
    ORDER BY x.create_ts, x.id LIMIT 1) o ON true
  WHERE b.status = 'BEGIN')
SELECT CAST(timezone('UTC', begin_ts) AS DATE) AS day, method, count(*) AS calls,
       count(*) FILTER (WHERE outcome = 'END') AS ended, count(*) FILTER (WHERE outcome = 'FAILURE') AS failed,
       count(*) FILTER (WHERE outcome = 'RUNNING') AS running,
       count(*) FILTER (WHERE outcome = 'FAILURE') / count(*) AS failure_rate
FROM c GROUP BY day, method
