-- Runs of points under the running peak: peak point before, lowest point, recovery point and length.
WITH marked AS (
    SELECT portfolio_id, ts, equity, drawdown,
           sum(CASE WHEN drawdown < 0 THEN 0 ELSE 1 END)
               OVER (PARTITION BY portfolio_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS grp
    FROM drawdown_series
),
peaks AS (
    SELECT portfolio_id, grp, ts AS peak_ts, equity AS peak,
           lead(ts) OVER (PARTITION BY portfolio_id ORDER BY ts) AS end_ts
    FROM marked WHERE drawdown >= 0
),
runs AS (
    SELECT portfolio_id, grp, min(ts) AS start_ts,
           first(ts ORDER BY equity, ts) AS trough_ts, min(equity) AS trough
    FROM marked WHERE drawdown < 0 GROUP BY portfolio_id, grp
)
SELECT r.portfolio_id, r.start_ts, p.peak_ts, p.peak, r.trough_ts, r.trough / p.peak - 1 AS depth,
       p.end_ts, date_diff('day', p.peak_ts::DATE, p.end_ts::DATE)::INTEGER AS days
FROM runs AS r JOIN peaks AS p USING (portfolio_id, grp)
