-- Each trade beside the bars of its symbol in the five minutes from its entry.
SELECT t.trade_id, t.portfolio_id, t.symbol, coalesce(sum(b.volume), 0) AS market_volume,
       t.shares / nullif(coalesce(sum(b.volume), 0), 0) AS participation,
       sum(b.close * b.volume) FILTER (WHERE b.close > 0 AND b.volume > 0) / sum(b.volume) FILTER (WHERE b.close > 0 AND b.volume > 0) AS vwap,
       t.entry_price / (sum(b.close * b.volume) FILTER (WHERE b.close > 0 AND b.volume > 0)
                        / sum(b.volume) FILTER (WHERE b.close > 0 AND b.volume > 0)) - 1 AS price_gap
FROM unique_trades AS t
LEFT JOIN clean_bars AS b ON b.symbol = t.symbol AND b.session = t.entry_time::DATE
                         AND b.ts >= t.entry_time AND b.ts < t.entry_time + INTERVAL 5 MINUTE
GROUP BY t.trade_id, t.portfolio_id, t.symbol, t.shares, t.entry_price
