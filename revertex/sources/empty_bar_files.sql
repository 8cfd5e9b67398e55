-- Chosen files that give no row with a valid time: the ticker-day counts as missing.
SELECT c.path, c.symbol, c.session, coalesce(r.n_rows, 0) AS n_rows,
       CASE WHEN coalesce(r.n_rows, 0) = 0 THEN 'no_rows' ELSE 'no_time' END AS reason
FROM chosen_bar_files AS c
LEFT JOIN (SELECT file_path, count(*) AS n_rows, count(ts) AS n_timed FROM raw_bar_times GROUP BY file_path) AS r
  ON r.file_path = c.path
WHERE coalesce(r.n_timed, 0) = 0
