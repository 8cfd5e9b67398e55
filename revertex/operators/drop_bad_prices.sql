-- Bars whose four prices are all present and above zero, unchanged.
SELECT symbol, session, bar_idx, ts, open, high, low, close, volume
FROM clean_bars WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
