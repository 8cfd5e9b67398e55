-- Fifty equal-width bins of trade profit per portfolio, from the lowest to the highest profit.
WITH bounds AS (
    SELECT portfolio_id,
           CASE WHEN min(pnl) = max(pnl) THEN min(pnl) - 0.5 ELSE min(pnl) END AS lo,
           CASE WHEN min(pnl) = max(pnl) THEN max(pnl) + 0.5 ELSE max(pnl) END AS hi
    FROM unique_trades WHERE pnl IS NOT NULL GROUP BY portfolio_id
),
bins AS (
    SELECT portfolio_id, lo, hi, b.bin::INTEGER AS bin,
           lo + (b.bin - 1) * (hi - lo) / 50 AS bin_lo, lo + b.bin * (hi - lo) / 50 AS bin_hi
    FROM bounds CROSS JOIN range(1, 51) AS b(bin)
)
SELECT b.portfolio_id, b.bin, b.bin_lo, b.bin_hi,
       count(t.pnl) AS n
FROM bins AS b
LEFT JOIN unique_trades AS t
  ON t.portfolio_id = b.portfolio_id AND t.pnl IS NOT NULL
 AND t.pnl >= b.bin_lo AND (t.pnl < b.bin_hi OR (b.bin = 50 AND t.pnl = b.hi))
GROUP BY b.portfolio_id, b.bin, b.bin_lo, b.bin_hi
