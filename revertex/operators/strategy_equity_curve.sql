-- The run's minute equity curve: seed, step marks and each weekday's 16:00 cash, forward-filled.
WITH days AS (
    SELECT d::DATE AS session
    FROM (SELECT min(session)::TIMESTAMP AS a, max(session)::TIMESTAMP AS b FROM clean_bars) AS s, range(s.a, s.b + INTERVAL 1 DAY, INTERVAL 1 DAY) AS g(d)
    WHERE isodow(d) <= 5
),
span AS (SELECT min(session) AS a, max(session) AS b FROM days),
points AS (
    SELECT a::TIMESTAMP AS ts, 1000000::DOUBLE AS equity, 0 AS seq, 0 AS step FROM span
    UNION ALL
    SELECT ts, equity, 1 AS seq, step FROM mark_to_market WHERE ts IS NOT NULL
    UNION ALL
    SELECT d.session::TIMESTAMP + INTERVAL 16 HOUR AS ts,
           1000000 + coalesce((SELECT sum(l.amount) FROM cash_ledger AS l WHERE l.session <= d.session), 0),
           2 AS seq, 0 AS step
    FROM days AS d
),
-- Points at the same time: closes after marks, a later step after an earlier one.
ordered AS (SELECT ts, arg_max(equity, (seq, step)) AS equity FROM points GROUP BY ts),
grid AS (
    SELECT m AS ts, m + INTERVAL 1 MINUTE AS minute_end
    FROM span, range(span.a::TIMESTAMP, span.b::TIMESTAMP + INTERVAL 16 HOUR + INTERVAL 1 MINUTE, INTERVAL 1 MINUTE) AS g(m)
)
SELECT g.ts, p.equity
FROM grid AS g ASOF LEFT JOIN ordered AS p ON g.minute_end > p.ts
