-- Expected against delivered minutes per listed ticker and exchange session within the bars' span.
WITH span AS (SELECT min(session) AS a, max(session) AS b FROM clean_bars),
syms AS (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM universe),
days AS (SELECT m.* FROM market_calendar AS m, span WHERE m.session BETWEEN span.a AND span.b),
present AS (
    SELECT b.symbol, b.session, count(DISTINCT b.ts) AS present
    FROM clean_bars AS b JOIN days AS d ON d.session = b.session
    WHERE b.ts BETWEEN d.open_ts AND d.close_ts GROUP BY b.symbol, b.session
)
SELECT s.symbol, d.session, date_diff('minute', d.open_ts, d.close_ts) + 1 AS expected,
       coalesce(p.present, 0) AS present,
       date_diff('minute', d.open_ts, d.close_ts) + 1 - coalesce(p.present, 0) AS missing
FROM syms AS s CROSS JOIN days AS d
LEFT JOIN present AS p ON p.symbol = s.symbol AND p.session = d.session
