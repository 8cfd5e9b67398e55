-- Per ticker-day counts, range, open, close, volume and the session's longest series.
-- first/last keep a NULL open or close of the first or last bar (arg_min/arg_max would skip it).
SELECT symbol, session, count(*) AS n_bars, min(ts) AS first_ts, arg_max(ts, bar_idx) AS last_ts,
       first(open ORDER BY bar_idx) AS day_open, max(high) AS day_high, min(low) AS day_low,
       last(close ORDER BY bar_idx) AS day_close, sum(volume) AS total_volume,
       median(volume) AS median_volume,
       max(count(*)) OVER (PARTITION BY session) AS max_len
FROM clean_bars GROUP BY symbol, session
