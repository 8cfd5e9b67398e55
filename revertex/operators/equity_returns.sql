-- Point-to-point return of each clean curve in time order; the first point and zero bases give no row.
SELECT portfolio_id, ts, equity / prev - 1 AS ret
FROM (
    SELECT portfolio_id, ts, equity, lag(equity) OVER (PARTITION BY portfolio_id ORDER BY ts) AS prev
    FROM clean_curves
) AS p
WHERE prev IS NOT NULL AND prev <> 0
