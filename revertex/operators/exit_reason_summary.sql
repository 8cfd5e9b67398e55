-- Trades, profit and mean return by exit kind per portfolio.
SELECT portfolio_id, coalesce(exit_reason, 'unknown') AS exit_reason, count(*) AS n_trades,
       coalesce(sum(pnl), 0)::DOUBLE AS total_pnl, avg(pnl_pct) AS avg_pnl_pct
FROM unique_trades GROUP BY 1, 2
