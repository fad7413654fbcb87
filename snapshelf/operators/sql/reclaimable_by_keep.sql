WITH ks AS (SELECT CAST(range AS INTEGER) AS keep FROM range(1, 15)),
runs AS (SELECT run_id, row_number() OVER (ORDER BY run_id DESC) AS pos
         FROM (SELECT DISTINCT run_id FROM object_log WHERE action IN ('CREATE', 'REFERENCE'))),
c AS (SELECT * FROM (SELECT DISTINCT * FROM object_log WHERE action = 'CREATE')
      QUALIFY row_number() OVER (PARTITION BY object_schema, object_name, curr_table_version ORDER BY run_id DESC) = 1),
alive AS (SELECT * FROM c WHERE NOT EXISTS (
            SELECT 1 FROM object_log d WHERE d.action = 'DROP' AND d.object_schema = c.object_schema
              AND d.object_name = c.object_name AND d.curr_table_version = c.curr_table_version)),
used AS (SELECT l.object_schema, l.object_name, l.curr_table_version, min(r.pos) AS pos
         FROM object_log l JOIN runs r ON r.run_id = l.run_id
         WHERE l.action IN ('CREATE', 'REFERENCE') GROUP BY l.object_schema, l.object_name, l.curr_table_version),
freed AS (SELECT ks.keep, a.target_bytes FROM ks, alive a
          JOIN used u ON u.object_schema = a.object_schema AND u.object_name = a.object_name
                     AND u.curr_table_version = a.curr_table_version
          WHERE u.pos > ks.keep)
SELECT ks.keep, CAST(count(f.keep) AS BIGINT) AS versions, CAST(coalesce(sum(f.target_bytes), 0) AS BIGINT) AS bytes
FROM ks LEFT JOIN freed f ON f.keep = ks.keep GROUP BY ks.keep
