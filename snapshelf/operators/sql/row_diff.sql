WITH s AS (SELECT object_schema, object_name, row_key, symbol, as_of, price, qty, note, tags, loc, count(*) AS n
           FROM source_rows GROUP BY ALL),
t AS (SELECT object_schema, object_name, row_key, symbol, as_of, price, qty, note, tags, loc, count(*) AS n
      FROM stored_rows GROUP BY object_schema, object_name, row_key, symbol, as_of, price, qty, note, tags, loc)
SELECT coalesce(s.object_schema, t.object_schema) AS object_schema, coalesce(s.object_name, t.object_name) AS object_name,
       CASE WHEN coalesce(s.n, 0) > coalesce(t.n, 0) THEN 'source' ELSE 'stored' END AS side,
       abs(coalesce(s.n, 0) - coalesce(t.n, 0)) AS copies,
       CASE WHEN s.n IS NULL THEN t.row_key ELSE s.row_key END AS row_key,
       CASE WHEN s.n IS NULL THEN t.symbol ELSE s.symbol END AS symbol,
       CASE WHEN s.n IS NULL THEN t.as_of ELSE s.as_of END AS as_of,
       CASE WHEN s.n IS NULL THEN t.price ELSE s.price END AS price,
       CASE WHEN s.n IS NULL THEN t.qty ELSE s.qty END AS qty,
       CASE WHEN s.n IS NULL THEN t.note ELSE s.note END AS note,
       CASE WHEN s.n IS NULL THEN t.tags ELSE s.tags END AS tags,
       CASE WHEN s.n IS NULL THEN t.loc ELSE s.loc END AS loc
FROM s FULL JOIN t
  ON s.object_schema IS NOT DISTINCT FROM t.object_schema AND s.object_name IS NOT DISTINCT FROM t.object_name
 AND s.row_key IS NOT DISTINCT FROM t.row_key AND s.symbol IS NOT DISTINCT FROM t.symbol
 AND s.as_of IS NOT DISTINCT FROM t.as_of AND s.price IS NOT DISTINCT FROM t.price
 AND s.qty IS NOT DISTINCT FROM t.qty AND s.note IS NOT DISTINCT FROM t.note
 AND s.tags IS NOT DISTINCT FROM t.tags AND s.loc IS NOT DISTINCT FROM t.loc
WHERE coalesce(s.n, 0) <> coalesce(t.n, 0)
