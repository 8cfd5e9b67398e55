-- The five-line summary per curve: span, point count, total return and drawdown in percent, daily-scaled Sharpe.
WITH r AS (
    SELECT portfolio_id, ts, equity,
           equity / lag(equity) OVER (PARTITION BY portfolio_id ORDER BY ts) - 1 AS r,
           row_number() OVER (PARTITION BY portfolio_id ORDER BY ts) AS pos
    FROM clean_curves
),
dd AS (
    SELECT portfolio_id, min(under) AS mdd
    FROM (
        SELECT portfolio_id,
               equity / max(equity) OVER (PARTITION BY portfolio_id ORDER BY ts
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS under
        FROM r WHERE pos > 1
    ) AS u
    GROUP BY portfolio_id
),
s AS (
    SELECT portfolio_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_points,
           arg_min(equity, ts) AS first_eq, arg_max(equity, ts) AS last_eq,
           avg(r) AS mean_r, stddev_samp(r) AS sd_r
    FROM r GROUP BY portfolio_id
)
SELECT s.portfolio_id, s.start_ts, s.end_ts, s.n_points,
       round(100 * (s.last_eq / s.first_eq - 1), 2) AS total_return_pct,
       round(100 * dd.mdd, 2) AS max_drawdown_pct,
       CASE WHEN s.sd_r > 0 THEN round(s.mean_r / s.sd_r * sqrt(252), 3) END AS sharpe
FROM s LEFT JOIN dd USING (portfolio_id)
