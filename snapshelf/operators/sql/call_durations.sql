SELECT b.session_id, b.method, b.partition_id, b.create_ts AS begin_ts, coalesce(o.status, 'RUNNING') AS outcome,
       date_diff('microsecond', b.create_ts, o.create_ts) / 1e6 AS seconds
FROM run_log b
LEFT JOIN LATERAL (
  SELECT x.status, x.create_ts FROM run_log x
  WHERE x.session_id = b.session_id AND x.method = b.method AND x.status IN ('END', 'FAILURE')
    AND x.create_ts >= b.create_ts
  ORDER BY x.create_ts, x.id LIMIT 1) o ON true
WHERE b.status = 'BEGIN'
