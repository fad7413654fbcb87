WITH lv AS (SELECT object_schema, object_name, curr_table_version
            FROM (SELECT DISTINCT * FROM object_log WHERE action = 'CREATE')
            QUALIFY row_number() OVER (PARTITION BY object_schema, object_name ORDER BY curr_table_version DESC) = 1),
p AS (SELECT view_schema, view_name,
             TRY_CAST(NULLIF(regexp_extract(base_table, '_([0-9]+)$', 1), '') AS INTEGER) AS published_version
      FROM published_views)
SELECT p.view_schema, p.view_name, p.published_version, lv.curr_table_version AS latest_version,
       lv.curr_table_version - p.published_version AS behind
FROM p LEFT JOIN lv ON lv.object_schema = p.view_schema AND lv.object_name = p.view_name
