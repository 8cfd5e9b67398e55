-- Sample deviation of daily returns times the square root of 252, per curve.
SELECT portfolio_id, count(*) AS n_days, stddev_samp(ret) * sqrt(252) AS volatility
FROM period_returns WHERE kind = 'day' GROUP BY portfolio_id
