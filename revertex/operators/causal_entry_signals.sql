-- Causal gates: volume median and trend come from the previous calendar weekday.
WITH ranks AS (SELECT upper(trim(symbol)) AS symbol, min(symbol_rank) AS symbol_rank FROM universe GROUP BY 1),
ub AS (SELECT i.* FROM causal_bar_indicators AS i JOIN ranks AS r ON i.symbol = r.symbol),
prior_medians AS (SELECT symbol, session, median(volume) AS m FROM ub GROUP BY symbol, session),
lens AS (
    SELECT session, max(n) AS max_len
    FROM (SELECT session, symbol, count(*) AS n FROM ub GROUP BY session, symbol) AS t GROUP BY session
),
framed AS (
    SELECT ub.*,
           lead(open) OVER (PARTITION BY symbol, session ORDER BY bar_idx) AS exec_price,
           lead(ts) OVER (PARTITION BY symbol, session ORDER BY bar_idx) AS exec_ts,
           lead(bar_idx) OVER (PARTITION BY symbol, session ORDER BY bar_idx) IS NOT NULL AS has_next,
           CASE isodow(session) WHEN 1 THEN session - 3 WHEN 7 THEN session - 2 ELSE session - 1 END AS prev_day
    FROM ub
)
SELECT f.symbol, f.session, f.bar_idx, f.z, f.exec_price, f.exec_ts,
       CASE WHEN NOT f.has_next THEN 'missing_data'
            WHEN NOT coalesce(f.exec_price > 0, false) THEN 'price_fail'
            WHEN NOT coalesce(f.z <= -0.65::DOUBLE, false) THEN 'z_fail'
            WHEN NOT coalesce(pm.m > 0 AND f.vol15 >= 0.35::DOUBLE * pm.m, false) THEN 'vol_fail'
            WHEN NOT coalesce(d.daily_close > d.daily_sma, false) THEN 'trend_fail'
            ELSE 'signal' END AS reason,
       f.open, f.ts, f.close, l.max_len
FROM framed AS f
JOIN lens AS l ON f.session = l.session
LEFT JOIN daily_trend AS d ON f.symbol = d.symbol AND d.session = f.prev_day
LEFT JOIN prior_medians AS pm ON f.symbol = pm.symbol AND pm.session = f.prev_day
WHERE l.max_len > 9 AND f.bar_idx BETWEEN 3 AND l.max_len - 7
