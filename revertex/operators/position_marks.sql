-- Each exited logged trade with every clean bar it spans on its entry day, valued at that bar's open.
SELECT t.trade_id, b.bar_idx, b.ts, CASE WHEN b.open > 0 THEN b.open ELSE t.entry_price END AS mark,
       t.shares * CASE WHEN b.open > 0 THEN b.open ELSE t.entry_price END AS value
FROM unique_trades AS t
JOIN clean_bars AS b ON b.symbol = t.symbol AND b.session = t.entry_time::DATE
WHERE t.exit_time IS NOT NULL AND b.ts >= t.entry_time AND b.ts < t.exit_time
