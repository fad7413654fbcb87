SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY versions DESC, copied_bytes DESC, object_schema, object_name) AS INTEGER) AS rank,
         object_schema, object_name, versions, copied_bytes
  FROM (SELECT object_schema, object_name, count(DISTINCT curr_table_version) AS versions,
               coalesce(sum(target_bytes), 0) AS copied_bytes
        FROM (SELECT DISTINCT * FROM object_log WHERE action = 'CREATE') GROUP BY object_schema, object_name))
WHERE rank <= 20
