-- Bar times delivered more than once with differing values within a ticker-day.
SELECT symbol, session, ts, count(*) AS n_rows,
       count(DISTINCT (open, high, low, close, volume)) AS n_versions
FROM clean_bars GROUP BY symbol, session, ts
HAVING count(DISTINCT (open, high, low, close, volume)) > 1
