-- Total and annualized return, maximum drawdown and minute-scaled Sharpe per curve.
WITH ends AS (
    SELECT portfolio_id, arg_min(equity, ts) AS e0, arg_max(equity, ts) AS e1,
           greatest(date_diff('day', min(ts)::DATE, max(ts)::DATE), 1) AS days
    FROM clean_curves GROUP BY portfolio_id
), rets AS (
    SELECT portfolio_id, equity / prev - 1 AS r
    FROM (SELECT *, lag(equity) OVER (PARTITION BY portfolio_id ORDER BY ts) AS prev FROM clean_curves) AS t
    WHERE prev IS NOT NULL AND prev <> 0
), stats AS (
    SELECT portfolio_id, avg(r) AS mu, stddev_samp(r) AS sd FROM rets GROUP BY portfolio_id
), dd AS (
    SELECT portfolio_id, min(drawdown) AS max_drawdown FROM drawdown_series GROUP BY portfolio_id
)
SELECT e.portfolio_id, e.e1 / e.e0 - 1 AS total_return,
       pow(e.e1 / e.e0, 252.0::DOUBLE / e.days) - 1 AS annualized_return,
       d.max_drawdown,
       CASE WHEN s.sd > 0 THEN s.mu / s.sd * sqrt(252.0::DOUBLE * 390.0::DOUBLE) ELSE 0::DOUBLE END AS sharpe
FROM ends AS e JOIN dd AS d USING (portfolio_id) LEFT JOIN stats AS s USING (portfolio_id)
