WITH v AS (SELECT object_schema, object_name, max(table_version) AS v FROM stored_rows GROUP BY ALL),
c AS (SELECT DISTINCT object_schema, object_name FROM source_catalog WHERE object_schema <> 'INFORMATION_SCHEMA'),
both_sides AS (
    SELECT s.* EXCLUDE (table_version), v.v, 1 AS x, 0 AS y, c.object_name IS NOT NULL AS listed
    FROM stored_rows s JOIN v ON v.object_schema = s.object_schema AND v.object_name = s.object_name AND v.v = s.table_version
    LEFT JOIN c ON c.object_schema = s.object_schema AND c.object_name = s.object_name
    UNION ALL BY NAME
    SELECT s.*, coalesce(v.v, 0) AS v, 0 AS x, 1 AS y, true AS listed
    FROM source_rows s JOIN c ON c.object_schema = s.object_schema AND c.object_name = s.object_name
    LEFT JOIN v ON v.object_schema = s.object_schema AND v.object_name = s.object_name),
n AS (SELECT object_schema, object_name, row_key, symbol, as_of, price, qty, note, tags, loc, v, sum(x) AS x,
             CASE WHEN listed THEN sum(y) ELSE sum(x) END AS y
      FROM both_sides GROUP BY object_schema, object_name, row_key, symbol, as_of, price, qty, note, tags, loc, v, listed)
SELECT n.* EXCLUDE (v, x, y), CAST(v AS INTEGER) AS valid_from, CAST(NULL AS INTEGER) AS valid_to, CAST(least(x, y) AS BIGINT) AS copies FROM n WHERE least(x, y) > 0
UNION ALL
SELECT n.* EXCLUDE (v, x, y), CAST(v AS INTEGER), CAST(v + 1 AS INTEGER), CAST(x - y AS BIGINT) FROM n WHERE x > y
UNION ALL
SELECT n.* EXCLUDE (v, x, y), CAST(v + 1 AS INTEGER), CAST(NULL AS INTEGER), CAST(y - x AS BIGINT) FROM n WHERE y > x
