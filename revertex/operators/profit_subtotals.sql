-- Profit for each of the 16 ways to keep or total the four columns.
SELECT array_to_string(list_filter([CASE WHEN grouping(portfolio_id) = 0 THEN 'portfolio_id' END,
                                    CASE WHEN grouping(symbol) = 0 THEN 'symbol' END,
                                    CASE WHEN grouping("month") = 0 THEN 'month' END,
                                    CASE WHEN grouping(exit_reason) = 0 THEN 'exit_reason' END], lambda x: x IS NOT NULL), ',') AS level,
       portfolio_id, symbol, "month", exit_reason, count(*) AS n_trades, count(pnl) AS closed,
       coalesce(sum(pnl), 0) AS total_pnl, count(*) FILTER (WHERE pnl > 0) / nullif(count(pnl), 0) AS win_rate
FROM (SELECT portfolio_id, symbol, date_trunc('month', entry_time)::DATE AS "month", exit_reason,
             CASE WHEN lower(pnl::VARCHAR) NOT LIKE '%nan' THEN pnl END AS pnl FROM unique_trades)
GROUP BY CUBE (portfolio_id, symbol, "month", exit_reason)
HAVING count(*) > 0
