-- Tickers whose mean session volume is above one million shares.
SELECT symbol, avg(v) AS avg_session_volume, count(*) AS n_sessions
FROM (SELECT symbol, session, coalesce(sum(volume), 0) AS v FROM clean_bars GROUP BY symbol, session) AS s
GROUP BY symbol HAVING avg(v) > 1000000
