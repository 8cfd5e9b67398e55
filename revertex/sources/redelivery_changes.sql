-- Bars that each unread file holds more or fewer times than the file read for its symbol and session.
WITH files AS (
    SELECT path, nullif(regexp_extract(path, '^bars/([^/]+)/', 1), '') AS symbol,
           try_strptime(regexp_extract(path, '(^|[^0-9])([0-9]{8})([^0-9]|$)[^/]*$', 2), '%Y%m%d')::DATE AS session
    FROM bar_files
), held AS (
    SELECT f.path, f.symbol, f.session, r.ts, r.open, r.high, r.low, r.close, r.volume, count(*) AS n
    FROM raw_bar_times AS r JOIN files AS f ON f.path = r.file_path
    WHERE r.ts BETWEEN f.session::TIMESTAMP + INTERVAL 570 MINUTE AND f.session::TIMESTAMP + INTERVAL 960 MINUTE
    GROUP BY ALL
), compared AS (
    SELECT DISTINCT h.path, c.path AS read_path FROM held AS h JOIN chosen_bar_files AS c USING (symbol, session) WHERE h.path <> c.path
), deltas AS (
    SELECT path, symbol, session, ts, open, high, low, close, volume, sum(n)::BIGINT AS delta
    FROM (SELECT h.* FROM held AS h JOIN compared USING (path)
          UNION ALL
          SELECT c.path, h.* EXCLUDE (path, n), -h.n FROM held AS h JOIN compared AS c ON c.read_path = h.path)
    GROUP BY ALL HAVING sum(n) <> 0
)
SELECT *, CASE WHEN max(delta) OVER w > 0 AND min(delta) OVER w < 0 THEN 'changed' WHEN delta > 0 THEN 'added' ELSE 'removed' END AS change
FROM deltas WINDOW w AS (PARTITION BY path, ts)
