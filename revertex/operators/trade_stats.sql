-- Count, wins, win rate, average win and loss and total profit per portfolio, before costs.
SELECT portfolio_id, count(*) AS n_trades, count(*) FILTER (WHERE pnl > 0) AS wins,
       (count(*) FILTER (WHERE pnl > 0))::DOUBLE / count(*) AS win_rate,
       avg(pnl) FILTER (WHERE pnl > 0) AS avg_win, avg(pnl) FILTER (WHERE pnl <= 0) AS avg_loss,
       sum(pnl) AS total_pnl
FROM unique_trades WHERE pnl IS NOT NULL GROUP BY portfolio_id
