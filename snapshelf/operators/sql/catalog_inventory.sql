SELECT c.object_type, c.object_schema, c.object_name, c.bytes, coalesce(r.n, 0) AS row_count, c.last_altered
FROM source_catalog c
LEFT JOIN (SELECT object_schema, object_name, count(*) AS n FROM source_rows GROUP BY object_schema, object_name) r
  ON r.object_schema = c.object_schema AND r.object_name = c.object_name
WHERE c.object_schema <> 'INFORMATION_SCHEMA'
