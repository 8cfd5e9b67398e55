-- Rows of the chosen files within 09:30-16:00 of their session, numbered by time then values.
SELECT c.symbol, c.session,
       (row_number() OVER (PARTITION BY c.symbol, c.session
                           ORDER BY r.ts NULLS FIRST, r.open NULLS FIRST, r.high NULLS FIRST,
                                    r.low NULLS FIRST, r.close NULLS FIRST, r.volume NULLS FIRST) - 1
       )::INTEGER AS bar_idx,
       r.ts, r.open, r.high, r.low, r.close, r.volume,
       date_diff('millisecond', c.session::TIMESTAMP, r.ts) AS ms_of_day
FROM raw_bar_times AS r
JOIN chosen_bar_files AS c ON r.file_path = c.path
WHERE r.ts BETWEEN c.session::TIMESTAMP + INTERVAL 570 MINUTE
              AND c.session::TIMESTAMP + INTERVAL 960 MINUTE
