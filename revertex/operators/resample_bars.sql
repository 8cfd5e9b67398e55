-- Five-minute OHLCV buckets of the clean bars, aligned to midnight.
SELECT symbol, session, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_ts,
       first(open ORDER BY bar_idx) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY bar_idx) AS close, sum(volume) AS volume, count(*) AS n_bars
FROM clean_bars GROUP BY symbol, session, time_bucket(INTERVAL 5 MINUTE, ts)
