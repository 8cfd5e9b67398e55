-- The first forty closed trades per portfolio in exit order.
SELECT * FROM (
    SELECT portfolio_id,
           row_number() OVER (PARTITION BY portfolio_id ORDER BY exit_time, trade_id)::INTEGER AS position,
           trade_id, symbol, entry_time, exit_time, entry_price, exit_price, pnl
    FROM unique_trades WHERE exit_time IS NOT NULL
) AS t WHERE position <= 40
