-- Running peak and drawdown at every point.
SELECT portfolio_id, ts, equity, peak, (equity - peak) / peak AS drawdown
FROM (
    SELECT *, max(equity) OVER (PARTITION BY portfolio_id ORDER BY ts
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM clean_curves
) AS t
