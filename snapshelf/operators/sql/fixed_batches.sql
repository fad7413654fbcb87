SELECT object_schema, CAST(floor((rn - 1) / 16) AS INTEGER) AS batch, count(*) AS items
FROM (SELECT object_schema, row_number() OVER (PARTITION BY object_schema ORDER BY object_name) AS rn
      FROM source_catalog WHERE object_schema <> 'INFORMATION_SCHEMA')
GROUP BY object_schema, batch
