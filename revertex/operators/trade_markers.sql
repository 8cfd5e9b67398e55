-- Entry and exit points of every exited trade.
SELECT trade_id, 'entry' AS kind, symbol, entry_time AS ts, entry_price AS price
FROM unique_trades WHERE exit_time IS NOT NULL AND exit_price IS NOT NULL
UNION ALL
SELECT trade_id, 'exit' AS kind, symbol, exit_time AS ts, exit_price AS price
FROM unique_trades WHERE exit_time IS NOT NULL AND exit_price IS NOT NULL
