-- Clean bars of listed tickers in January 2024 with each ticker's lowest universe rank.
SELECT b.symbol, u.symbol_rank, b.session, b.bar_idx, b.ts, b.open, b.high, b.low, b.close, b.volume
FROM clean_bars AS b
JOIN (SELECT upper(trim(symbol)) AS symbol, min(symbol_rank) AS symbol_rank FROM universe GROUP BY 1) AS u
  ON u.symbol = b.symbol
WHERE b.session BETWEEN DATE '2024-01-02' AND DATE '2024-01-31'
