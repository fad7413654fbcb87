SELECT id, create_ts, session_id, method, status FROM run_log WHERE contains(lower(message), 'trades_tick')
