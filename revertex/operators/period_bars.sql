-- The run period's bars: clean bars of listed tickers with sessions in January 2024, the default period.
SELECT b.* FROM all_clean_bars AS b
WHERE b.session BETWEEN DATE '2024-01-02' AND DATE '2024-01-31'
  AND b.symbol IN (SELECT upper(trim(symbol)) FROM universe)
