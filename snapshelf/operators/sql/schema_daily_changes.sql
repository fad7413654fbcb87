SELECT object_schema, day, copies,
       sum(copies) OVER (PARTITION BY object_schema ORDER BY day ROWS UNBOUNDED PRECEDING) AS cumulative
FROM (SELECT object_schema, CAST(make_timestamp(run_id * 1000) AS DATE) AS day, count(*) AS copies
      FROM (SELECT DISTINCT * FROM object_log WHERE action = 'CREATE') GROUP BY object_schema, day)
