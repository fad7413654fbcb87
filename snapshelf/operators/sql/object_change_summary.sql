WITH s AS (SELECT object_schema, object_name, row_key, symbol, as_of, price, qty, note, tags, loc, count(*) AS n
           FROM source_rows GROUP BY ALL),
t AS (SELECT object_schema, object_name, row_key, symbol, as_of, price, qty, note, tags, loc, count(*) AS n
      FROM stored_rows GROUP BY object_schema, object_name, row_key, symbol, as_of, price, qty, note, tags, loc),
d AS (SELECT coalesce(s.object_schema, t.object_schema) AS object_schema, coalesce(s.object_name, t.object_name) AS object_name,
             greatest(coalesce(s.n, 0) - coalesce(t.n, 0), 0) AS added, greatest(coalesce(t.n, 0) - coalesce(s.n, 0), 0) AS removed
      FROM s FULL JOIN t
        ON s.object_schema IS NOT DISTINCT FROM t.object_schema AND s.object_name IS NOT DISTINCT FROM t.object_name
       AND s.row_key IS NOT DISTINCT FROM t.row_key AND s.symbol IS NOT DISTINCT FROM t.symbol
       AND s.as_of IS NOT DISTINCT FROM t.as_of AND s.price IS NOT DISTINCT FROM t.price
       AND s.qty IS NOT DISTINCT FROM t.qty AND s.note IS NOT DISTINCT FROM t.note
       AND s.tags IS NOT DISTINCT FROM t.tags AND s.loc IS NOT DISTINCT FROM t.loc),
keys AS (SELECT object_schema, object_name FROM source_rows UNION SELECT object_schema, object_name FROM stored_rows),
sc AS (SELECT object_schema, object_name, count(*) AS n FROM source_rows GROUP BY ALL),
tc AS (SELECT object_schema, object_name, count(*) AS n FROM stored_rows GROUP BY ALL),
dd AS (SELECT object_schema, object_name, sum(added) AS added, sum(removed) AS removed FROM d GROUP BY ALL)
SELECT k.object_schema, k.object_name, coalesce(sc.n, 0) AS source_count, coalesce(tc.n, 0) AS stored_count,
       CAST(coalesce(dd.added, 0) AS BIGINT) AS added, CAST(coalesce(dd.removed, 0) AS BIGINT) AS removed,
       CASE WHEN tc.n IS NULL THEN 'new' WHEN sc.n IS NULL THEN 'gone'
            WHEN coalesce(dd.added, 0) + coalesce(dd.removed, 0) > 0 THEN 'changed' ELSE 'same' END AS status
FROM keys k
LEFT JOIN sc ON sc.object_schema = k.object_schema AND sc.object_name = k.object_name
LEFT JOIN tc ON tc.object_schema = k.object_schema AND tc.object_name = k.object_name
LEFT JOIN dd ON dd.object_schema IS NOT DISTINCT FROM k.object_schema AND dd.object_name IS NOT DISTINCT FROM k.object_name
