-- The first 32 traded tickers per portfolio in code-point order, with their trade counts.
SELECT portfolio_id, symbol, n_trades
FROM (
    SELECT portfolio_id, symbol, count(*) AS n_trades,
           row_number() OVER (PARTITION BY portfolio_id ORDER BY symbol COLLATE "binary") AS pos
    FROM unique_trades GROUP BY portfolio_id, symbol
) AS s
WHERE pos <= 32
