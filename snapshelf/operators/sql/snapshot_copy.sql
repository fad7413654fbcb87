SELECT object_schema, object_name, row_key, symbol, as_of, price, qty, note, tags, loc
FROM source_rows WHERE object_schema = 'MARKETS' AND object_name = 'TRADES_TICK'
