SELECT object_schema, object_name, curr_schema_name, curr_table_version, target_bytes, target_fingerprint
FROM (SELECT DISTINCT * FROM object_log WHERE action = 'CREATE')
QUALIFY row_number() OVER (PARTITION BY object_schema, object_name ORDER BY curr_table_version DESC, run_id DESC) = 1
