SELECT run_id, position FROM (
  SELECT run_id, CAST(row_number() OVER (ORDER BY run_id DESC) AS INTEGER) AS position
  FROM (SELECT DISTINCT run_id FROM object_log WHERE action IN ('CREATE', 'REFERENCE')))
WHERE position <= 14
