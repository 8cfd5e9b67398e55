-- The first 14 strategy trades of each session by entry bar, then universe rank.
SELECT symbol, session, entry_idx, symbol_rank, slot, entry_price, exit_price, pnl
FROM (
    SELECT t.*, r.symbol_rank,
           row_number() OVER (PARTITION BY t.session ORDER BY t.entry_idx, r.symbol_rank)::INTEGER AS slot
    FROM strategy_trades AS t JOIN universe_ranks AS r USING (symbol)
) AS s
WHERE slot <= 14
