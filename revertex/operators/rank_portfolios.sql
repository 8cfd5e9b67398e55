-- The ten curves with the highest Sharpe ratio, ties by portfolio id.
SELECT rank, portfolio_id, sharpe, total_return, max_drawdown
FROM (
    SELECT *, row_number() OVER (ORDER BY sharpe DESC NULLS LAST, portfolio_id)::INTEGER AS rank
    FROM performance_summary
) AS r
WHERE rank <= 10
