-- Gross profit over gross loss per portfolio.
SELECT portfolio_id, gross_profit, gross_loss,
       CASE WHEN gross_loss <> 0 THEN gross_profit / gross_loss END AS profit_factor
FROM (
    SELECT portfolio_id,
           coalesce(sum(pnl) FILTER (WHERE pnl > 0), 0)::DOUBLE AS gross_profit,
           coalesce(abs(sum(pnl) FILTER (WHERE pnl < 0)), 0)::DOUBLE AS gross_loss
    FROM unique_trades WHERE pnl IS NOT NULL GROUP BY portfolio_id
) AS t
