-- Listed files, raw rows, share of all rows and rows of the chosen files, per ticker folder.
WITH files AS (
    SELECT path, nullif(regexp_extract(path, '^bars/([^/]+)/', 1), '') AS symbol FROM bar_files
),
rows_per_file AS (SELECT file_path, count(*) AS n FROM minute_bars GROUP BY file_path)
SELECT f.symbol, count(*) AS n_files, coalesce(sum(r.n), 0) AS n_rows,
       coalesce(sum(r.n), 0) / (SELECT count(*) FROM minute_bars) AS row_share,
       coalesce(sum(r.n) FILTER (WHERE c.path IS NOT NULL), 0) AS chosen_rows
FROM files AS f
LEFT JOIN rows_per_file AS r ON r.file_path = f.path
LEFT JOIN chosen_bar_files AS c ON c.path = f.path
WHERE f.symbol IS NOT NULL
GROUP BY f.symbol
