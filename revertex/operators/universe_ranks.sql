-- Lowest rank per listed ticker, trimmed and upper-cased.
SELECT upper(trim(symbol)) AS symbol, min(symbol_rank) AS symbol_rank FROM universe GROUP BY 1
