-- Every raw bar row with its wall-clock time: layout A (date + ms_of_day), else the text timestamp.
-- NaN is tested on the text form: some engines fold isnan() away using the file's min/max statistics.
SELECT file_path,
       coalesce(
           CASE WHEN regexp_full_match(date, '[0-9]{8}') AND ms_of_day IS NOT NULL
                THEN try_strptime(date, '%Y%m%d') + to_milliseconds(ms_of_day) END,
           CASE WHEN regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2})?', 2) <> ''
                THEN try_cast(
                    regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2})?', 1)
                    || ' ' ||
                    regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2})?', 2)
                    || coalesce(nullif(regexp_extract("timestamp",
                          '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2})?', 3), ''), ':00')
                    AS TIMESTAMP) END
       ) AS ts,
       CASE WHEN lower(open::VARCHAR) LIKE '%nan' THEN NULL ELSE open END AS open,
       CASE WHEN lower(high::VARCHAR) LIKE '%nan' THEN NULL ELSE high END AS high,
       CASE WHEN lower(low::VARCHAR) LIKE '%nan' THEN NULL ELSE low END AS low,
       CASE WHEN lower(close::VARCHAR) LIKE '%nan' THEN NULL ELSE close END AS close,
       CASE WHEN lower(volume::VARCHAR) LIKE '%nan' THEN NULL ELSE volume END AS volume
FROM minute_bars
