-- Compounded return over each day and the 20 day rows before it, per curve; null until 21 days exist.
SELECT portfolio_id, period_start,
       CASE WHEN count(*) OVER w = 21 THEN exp(sum(ln(1 + ret)) OVER w) - 1 END AS rolling_ret
FROM period_returns WHERE kind = 'day'
WINDOW w AS (PARTITION BY portfolio_id ORDER BY period_start ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
