-- Non-missing daily closes of the tickers the report pages show.
SELECT d.symbol, d.session, d.daily_close
FROM daily_trend AS d
WHERE d.daily_close IS NOT NULL AND d.symbol IN (SELECT symbol FROM traded_symbols)
