-- Data-quality counts of each chosen file, from raw rows to kept bars.
WITH raw AS (
    SELECT c.symbol, c.session, count(r.file_path) AS raw_rows,
           count(r.file_path) FILTER (WHERE r.ts IS NULL) AS no_time,
           count(*) FILTER (WHERE r.ts IS NOT NULL AND NOT (r.ts BETWEEN c.session::TIMESTAMP + INTERVAL 570 MINUTE
                                                                    AND c.session::TIMESTAMP + INTERVAL 960 MINUTE))
               AS out_of_hours
    FROM chosen_bar_files AS c LEFT JOIN raw_bar_times AS r ON r.file_path = c.path
    GROUP BY c.symbol, c.session
),
kept AS (
    SELECT symbol, session, count(*) AS bars, count(*) FILTER (WHERE close IS NULL) AS null_close,
           count(*) FILTER (WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS bad_price,
           count(*) FILTER (WHERE high < low) AS high_below_low,
           count(*) FILTER (WHERE n_ts > 1) AS repeated_ts
    FROM (SELECT *, count(*) OVER (PARTITION BY symbol, session, ts) AS n_ts FROM clean_bars) AS b
    GROUP BY symbol, session
)
SELECT r.symbol, r.session, r.raw_rows, r.no_time, r.out_of_hours, coalesce(k.bars, 0) AS bars,
       coalesce(k.null_close, 0) AS null_close, coalesce(k.bad_price, 0) AS bad_price,
       coalesce(k.high_below_low, 0) AS high_below_low, coalesce(k.repeated_ts, 0) AS repeated_ts
FROM raw AS r LEFT JOIN kept AS k USING (symbol, session)
