WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM object_log WHERE action = 'CREATE')
           QUALIFY row_number() OVER (PARTITION BY object_schema, object_name, curr_table_version ORDER BY run_id DESC) = 1),
f AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY object_schema, object_name ORDER BY curr_table_version) = 1),
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY object_schema, object_name ORDER BY curr_table_version DESC) = 1)
SELECT f.object_schema, f.object_name, f.target_bytes AS first_bytes, l.target_bytes AS latest_bytes,
       f.target_row_count AS first_rows, l.target_row_count AS latest_rows,
       CASE WHEN f.target_bytes = 0 THEN NULL ELSE l.target_bytes / f.target_bytes END AS byte_ratio
FROM f JOIN l ON f.object_schema = l.object_schema AND f.object_name = l.object_name
