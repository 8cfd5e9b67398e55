-- Bar files written a calendar day or more after their session, and whether each is the file read.
SELECT f.path, f.symbol, f.session, f.modified_ts,
       date_diff('day', f.session, f.modified_ts::DATE)::INTEGER AS delay_days,
       c.path IS NOT NULL AS is_chosen
FROM (
    SELECT path, modified_ts,
           nullif(regexp_extract(path, '^bars/([^/]+)/', 1), '') AS symbol,
           try_strptime(nullif(regexp_extract(regexp_extract(path, '([^/]+)$', 1),
                                              '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2), ''),
                        '%Y%m%d')::DATE AS session
    FROM bar_files
) AS f
LEFT JOIN chosen_bar_files AS c ON c.path = f.path
WHERE f.symbol IS NOT NULL AND f.session IS NOT NULL AND f.modified_ts::DATE > f.session
