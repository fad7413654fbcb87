WITH b AS (
  SELECT object_schema, object_name, CAST(coalesce(bytes, 0) AS HUGEINT) AS b
  FROM source_catalog WHERE object_schema <> 'INFORMATION_SCHEMA'),
r AS (
  SELECT object_schema, object_name,
         CAST(row_number() OVER (ORDER BY b, object_schema, object_name) AS HUGEINT) AS r,
         CAST(sum(b) OVER (ORDER BY b, object_schema, object_name ROWS UNBOUNDED PRECEDING) AS HUGEINT) AS run
  FROM b),
t AS (SELECT CAST(count(*) AS HUGEINT) AS n, CAST(coalesce(sum(b), 0) AS HUGEINT) AS tot FROM b),
k AS (SELECT n, tot, CAST(least(ceil(n / 16.0), 4) AS HUGEINT) AS k FROM t)
SELECT object_schema, object_name,
       CAST((k * (8 * run + r * 1000000000)) // (8 * tot + (1 + n) * 1000000000) + 1 AS INTEGER) AS bucket
FROM r, k
