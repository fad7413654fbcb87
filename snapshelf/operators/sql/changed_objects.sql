WITH cat AS (SELECT object_schema, object_name, bytes FROM source_catalog WHERE object_schema <> 'INFORMATION_SCHEMA'),
lv AS (SELECT object_schema, object_name, curr_table_version, target_fingerprint
       FROM (SELECT DISTINCT * FROM object_log WHERE action = 'CREATE')
       QUALIFY row_number() OVER (PARTITION BY object_schema, object_name
                                  ORDER BY curr_table_version DESC, run_id DESC) = 1),
s AS (SELECT object_schema, object_name, row_key, symbol, as_of, price, qty, note, tags, loc, count(*) AS n
      FROM source_rows GROUP BY ALL),
t AS (SELECT st.object_schema, st.object_name, row_key, symbol, as_of, price, qty, note, tags, loc, count(*) AS n
      FROM stored_rows st JOIN lv ON lv.object_schema = st.object_schema AND lv.object_name = st.object_name
                                 AND lv.curr_table_version = st.table_version
      GROUP BY st.object_schema, st.object_name, row_key, symbol, as_of, price, qty, note, tags, loc),
diff AS (SELECT DISTINCT coalesce(s.object_schema, t.object_schema) AS object_schema,
                         coalesce(s.object_name, t.object_name) AS object_name
         FROM s FULL JOIN t
           ON s.object_schema IS NOT DISTINCT FROM t.object_schema AND s.object_name IS NOT DISTINCT FROM t.object_name
          AND s.row_key IS NOT DISTINCT FROM t.row_key AND s.symbol IS NOT DISTINCT FROM t.symbol
          AND s.as_of IS NOT DISTINCT FROM t.as_of AND s.price IS NOT DISTINCT FROM t.price
          AND s.qty IS NOT DISTINCT FROM t.qty AND s.note IS NOT DISTINCT FROM t.note
          AND s.tags IS NOT DISTINCT FROM t.tags AND s.loc IS NOT DISTINCT FROM t.loc
         WHERE coalesce(s.n, 0) <> coalesce(t.n, 0)),
r AS (SELECT c.object_schema, c.object_name, c.bytes,
             CASE WHEN lv.curr_table_version IS NULL THEN 'new'
                  WHEN lv.target_fingerprint IS NULL THEN 'no_fingerprint'
                  WHEN d.object_name IS NOT NULL THEN 'changed' END AS reason
      FROM cat c
      LEFT JOIN lv ON lv.object_schema = c.object_schema AND lv.object_name = c.object_name
      LEFT JOIN diff d ON d.object_schema = c.object_schema AND d.object_name = c.object_name)
SELECT object_schema, object_name, reason, bytes,
       CAST(row_number() OVER (ORDER BY bytes DESC NULLS LAST, object_schema, object_name) AS INTEGER) AS position
FROM r WHERE reason IS NOT NULL
