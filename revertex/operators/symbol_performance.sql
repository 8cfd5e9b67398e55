-- Per-ticker results across all portfolios.
SELECT symbol, count(*) AS n_trades, count(pnl) AS closed, sum(pnl) AS total_pnl,
       CASE WHEN count(pnl) > 0 THEN (count(*) FILTER (WHERE pnl > 0))::DOUBLE / count(pnl) END AS win_rate,
       avg(pnl_pct) AS avg_pnl_pct, count(DISTINCT portfolio_id) AS n_portfolios
FROM unique_trades GROUP BY symbol
