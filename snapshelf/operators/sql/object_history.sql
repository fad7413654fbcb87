SELECT run_id, object_schema, object_name, action, curr_schema_name, curr_table_version, create_ts
FROM object_log WHERE starts_with(upper(object_name), 'FX_RATES')
