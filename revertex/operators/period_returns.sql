-- Day and month returns of each clean curve: period end over the previous period end (the first point for the first period).
WITH periods AS (
    SELECT portfolio_id, 'day' AS kind, ts::DATE AS period_start, ts, equity FROM clean_curves
    UNION ALL
    SELECT portfolio_id, 'month' AS kind, date_trunc('month', ts)::DATE AS period_start, ts, equity FROM clean_curves
),
ends AS (
    SELECT portfolio_id, kind, period_start, arg_max(equity, ts) AS end_value
    FROM periods GROUP BY portfolio_id, kind, period_start
),
firsts AS (
    SELECT portfolio_id, arg_min(equity, ts) AS first_value FROM clean_curves GROUP BY portfolio_id
)
SELECT e.portfolio_id, e.kind, e.period_start,
       e.end_value / coalesce(lag(e.end_value) OVER (PARTITION BY e.portfolio_id, e.kind ORDER BY e.period_start),
                              f.first_value) - 1 AS ret,
       e.end_value / coalesce(lag(e.end_value) OVER (PARTITION BY e.portfolio_id, e.kind ORDER BY e.period_start),
                              f.first_value) - 1 > 0 AS profitable
FROM ends AS e JOIN firsts AS f USING (portfolio_id)
