-- What each portfolio held at the time of each of its entries and exits, and the first highest figures.
WITH held AS (
    SELECT portfolio_id, entry_time, coalesce(exit_time, TIMESTAMP '9999-12-31') AS exit_time,
           coalesce((shares * entry_price)::DECIMAL(28, 8), 0) AS capital
    FROM unique_trades WHERE exit_time IS NULL OR exit_time > entry_time
), moments AS (
    SELECT m.portfolio_id, m.ts, count(*) AS n, round(sum(h.capital), 2) AS capital
    FROM (SELECT DISTINCT portfolio_id, entry_time AS ts FROM held) AS m
    JOIN held AS h ON h.portfolio_id = m.portfolio_id AND h.entry_time <= m.ts AND h.exit_time > m.ts
    GROUP BY m.portfolio_id, m.ts
)
SELECT portfolio_id, coalesce(max(n), 0) AS max_open, arg_min(ts, (-n, ts)) AS max_open_ts,
       coalesce(max(capital), 0)::DOUBLE AS max_capital, arg_min(ts, (-capital, ts)) AS max_capital_ts,
       coalesce(max(n), 0) > 14 AS over_limit
FROM (SELECT DISTINCT portfolio_id FROM unique_trades) LEFT JOIN moments USING (portfolio_id)
GROUP BY portfolio_id
