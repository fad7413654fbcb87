SELECT d.scheduler_session_id, d.partition_id,
       coalesce(x.session_id, 0) AS session_id, coalesce(x.status, 'WAIT TO COMPLETE') AS status
FROM due_partitions d
LEFT JOIN (
  SELECT d2.scheduler_session_id, d2.partition_id, l.session_id, l.status
  FROM due_partitions d2
  JOIN run_log l ON l.scheduler_session_id = d2.scheduler_session_id AND l.partition_id = d2.partition_id
                AND l.create_ts > d2.create_ts
  QUALIFY row_number() OVER (PARTITION BY d2.scheduler_session_id, d2.partition_id
                             ORDER BY l.create_ts DESC, l.id DESC) = 1) x
  ON x.scheduler_session_id = d.scheduler_session_id AND x.partition_id = d.partition_id
