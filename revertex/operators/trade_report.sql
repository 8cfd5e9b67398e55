-- The eight-column report of exited logged trades with stop, target and the entry day's moving average.
SELECT t.portfolio_id, t.trade_id, t.entry_time AS TimeOfSignal, t.symbol AS Ticker, t.entry_price AS EntryPrice,
       t.entry_price * 0.978 AS StopLoss, t.entry_price * 1.10 AS TargetPrice, t.pnl AS RealizedPnL,
       d.daily_sma AS DailySMAValue, t.z_score AS ZScore
FROM unique_trades AS t
LEFT JOIN daily_trend AS d ON d.symbol = t.symbol AND d.session = t.entry_time::DATE
WHERE t.exit_time IS NOT NULL
