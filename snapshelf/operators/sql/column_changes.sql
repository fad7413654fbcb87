WITH last AS (SELECT object_schema, object_name, max(table_version) AS table_version FROM stored_rows GROUP BY ALL),
t AS (SELECT s.* FROM stored_rows s JOIN last USING (object_schema, object_name, table_version)),
once_s AS (SELECT object_schema, object_name, row_key FROM source_rows GROUP BY ALL HAVING count(*) = 1),
once_t AS (SELECT object_schema, object_name, row_key FROM t GROUP BY ALL HAVING count(*) = 1),
pairs AS (SELECT s AS s, t AS t, s.object_schema, s.object_name
          FROM source_rows s JOIN t USING (object_schema, object_name, row_key)
          JOIN once_s USING (object_schema, object_name, row_key) JOIN once_t USING (object_schema, object_name, row_key)),
objects AS (SELECT DISTINCT object_schema, object_name FROM source_rows INTERSECT SELECT DISTINCT object_schema, object_name FROM t),
names AS (SELECT unnest(['symbol', 'as_of', 'price', 'qty', 'note', 'tags', 'loc']) AS column_name),
blank_source AS (SELECT object_schema, object_name, 'symbol' AS column_name, count(*) AS n FROM source_rows WHERE symbol IS NULL GROUP BY ALL
    UNION ALL SELECT object_schema, object_name, 'as_of' AS column_name, count(*) AS n FROM source_rows WHERE as_of IS NULL GROUP BY ALL
    UNION ALL SELECT object_schema, object_name, 'price' AS column_name, count(*) AS n FROM source_rows WHERE price IS NULL GROUP BY ALL
    UNION ALL SELECT object_schema, object_name, 'qty' AS column_name, count(*) AS n FROM source_rows WHERE qty IS NULL GROUP BY ALL
    UNION ALL SELECT object_schema, object_name, 'note' AS column_name, count(*) AS n FROM source_rows WHERE note IS NULL GROUP BY ALL
    UNION ALL SELECT object_schema, object_name, 'tags' AS column_name, count(*) AS n FROM source_rows WHERE tags IS NULL GROUP BY ALL
    UNION ALL SELECT object_schema, object_name, 'loc' AS column_name, count(*) AS n FROM source_rows WHERE loc IS NULL GROUP BY ALL),
blank_stored AS (SELECT object_schema, object_name, 'symbol' AS column_name, count(*) AS n FROM t WHERE symbol IS NULL GROUP BY ALL
    UNION ALL SELECT object_schema, object_name, 'as_of' AS column_name, count(*) AS n FROM t WHERE as_of IS NULL GROUP BY ALL
    UNION ALL SELECT object_schema, object_name, 'price' AS column_name, count(*) AS n FROM t WHERE price IS NULL GROUP BY ALL
    UNION ALL SELECT object_schema, object_name, 'qty' AS column_name, count(*) AS n FROM t WHERE qty IS NULL GROUP BY ALL
    UNION ALL SELECT object_schema, object_name, 'note' AS column_name, count(*) AS n FROM t WHERE note IS NULL GROUP BY ALL
    UNION ALL SELECT object_schema, object_name, 'tags' AS column_name, count(*) AS n FROM t WHERE tags IS NULL GROUP BY ALL
    UNION ALL SELECT object_schema, object_name, 'loc' AS column_name, count(*) AS n FROM t WHERE loc IS NULL GROUP BY ALL),
revised AS (SELECT object_schema, object_name, 'symbol' AS column_name, count(*) AS n FROM pairs WHERE s.symbol IS DISTINCT FROM t.symbol GROUP BY ALL
    UNION ALL SELECT object_schema, object_name, 'as_of' AS column_name, count(*) AS n FROM pairs WHERE s.as_of IS DISTINCT FROM t.as_of GROUP BY ALL
    UNION ALL SELECT object_schema, object_name, 'price' AS column_name, count(*) AS n FROM pairs WHERE s.price IS DISTINCT FROM t.price GROUP BY ALL
    UNION ALL SELECT object_schema, object_name, 'qty' AS column_name, count(*) AS n FROM pairs WHERE s.qty IS DISTINCT FROM t.qty GROUP BY ALL
    UNION ALL SELECT object_schema, object_name, 'note' AS column_name, count(*) AS n FROM pairs WHERE s.note IS DISTINCT FROM t.note GROUP BY ALL
    UNION ALL SELECT object_schema, object_name, 'tags' AS column_name, count(*) AS n FROM pairs WHERE s.tags IS DISTINCT FROM t.tags GROUP BY ALL
    UNION ALL SELECT object_schema, object_name, 'loc' AS column_name, count(*) AS n FROM pairs WHERE s.loc IS DISTINCT FROM t.loc GROUP BY ALL),
paired AS (SELECT object_schema, object_name, count(*) AS n FROM pairs GROUP BY ALL)
SELECT object_schema, object_name, column_name, coalesce(b.n, 0) AS stored_nulls, coalesce(a.n, 0) AS source_nulls,
       coalesce(p.n, 0) AS paired_keys, coalesce(r.n, 0) AS revised
FROM objects CROSS JOIN names
LEFT JOIN blank_source a USING (object_schema, object_name, column_name)
LEFT JOIN blank_stored b USING (object_schema, object_name, column_name)
LEFT JOIN revised r USING (object_schema, object_name, column_name)
LEFT JOIN paired p USING (object_schema, object_name)
