SELECT object_schema, object_name, count(DISTINCT curr_table_version) AS versions,
       min(request_ts) AS first_copy, max(request_ts) AS last_copy,
       CASE WHEN count(DISTINCT curr_table_version) > 1
            THEN date_diff('microsecond', min(request_ts), max(request_ts)) / 86400e6
                 / (count(DISTINCT curr_table_version) - 1) END AS mean_gap_days
FROM (SELECT DISTINCT * FROM object_log WHERE action = 'CREATE')
GROUP BY object_schema, object_name
