-- Daily close and five-day SMA per listed symbol on every weekday of the bar span.
WITH syms AS (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM universe),
span AS (SELECT min(session) AS a, max(session) AS b FROM clean_bars),
cal AS (SELECT unnest(generate_series(a::TIMESTAMP, b::TIMESTAMP, INTERVAL 1 DAY))::DATE AS session FROM span),
grid AS (SELECT s.symbol, c.session FROM syms AS s CROSS JOIN cal AS c WHERE dayofweek(c.session) BETWEEN 1 AND 5),
closes AS (
    SELECT symbol, session, arg_max_null(close, bar_idx) AS daily_close FROM clean_bars GROUP BY symbol, session
)
SELECT g.symbol, g.session, c.daily_close,
       CASE WHEN count(c.daily_close) OVER w = 5 THEN avg(c.daily_close) OVER w END AS daily_sma
FROM grid AS g LEFT JOIN closes AS c ON g.symbol = c.symbol AND g.session = c.session
WINDOW w AS (PARTITION BY g.symbol ORDER BY g.session ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
