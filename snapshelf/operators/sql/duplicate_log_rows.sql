SELECT run_id, object_schema, object_name, action, curr_table_version, count(*) AS copies
FROM object_log
GROUP BY run_id, request_id, request_ts, object_schema, object_name, prev_schema_name, prev_table_version,
         curr_schema_name, curr_table_version, source_fingerprint, target_fingerprint, source_commit_ts,
         target_commit_ts, source_bytes, target_bytes, source_row_count, target_row_count, action, create_ts,
         fingerprint_check
HAVING count(*) > 1
