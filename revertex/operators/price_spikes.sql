-- Bars with a price more than twice, or less than half, their session's median close.
WITH levels AS (
    SELECT symbol, session, median(close) FILTER (WHERE close > 0) AS median_close,
           max(bar_idx) FILTER (WHERE close IS NOT NULL) AS last_idx
    FROM clean_bars GROUP BY symbol, session
)
SELECT b.symbol, b.session, b.bar_idx, b.ts, b.open, b.high, b.low, b.close, l.median_close,
       coalesce(b.bar_idx = t.entry_idx OR b.bar_idx = CASE WHEN t.exit_reason = 'close' THEN l.last_idx ELSE t.exit_idx END, false) AS fills_trade
FROM clean_bars AS b JOIN levels AS l USING (symbol, session)
LEFT JOIN strategy_trades AS t ON t.symbol = b.symbol AND t.session = b.session
WHERE len(list_filter([b.open, b.high, b.low, b.close], lambda p: p > 0 AND (p > 2 * l.median_close OR p < l.median_close / 2))) > 0
