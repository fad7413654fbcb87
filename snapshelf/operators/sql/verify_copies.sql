SELECT object_schema, object_name, curr_table_version, source_fingerprint, target_fingerprint,
       source_row_count, target_row_count,
       CASE WHEN source_row_count IS DISTINCT FROM target_row_count
              OR (source_fingerprint IS NOT NULL AND target_fingerprint IS NOT NULL
                  AND source_fingerprint <> target_fingerprint) THEN 'mismatch'
            WHEN source_fingerprint IS NULL OR target_fingerprint IS NULL THEN 'unchecked'
            ELSE 'ok' END AS status
FROM (SELECT DISTINCT * FROM object_log WHERE action = 'CREATE')
QUALIFY row_number() OVER (PARTITION BY object_schema, object_name, curr_table_version ORDER BY run_id DESC) = 1
