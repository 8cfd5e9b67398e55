-- Every whole minute of each curve's span with the equity of the latest point before the minute ends.
WITH span AS (
    SELECT portfolio_id, date_trunc('minute', min(ts)) AS a, date_trunc('minute', max(ts)) AS b
    FROM clean_curves GROUP BY portfolio_id
),
grid AS (
    SELECT portfolio_id, unnest(generate_series(a, b, INTERVAL 1 MINUTE)) AS ts FROM span
),
ends AS (SELECT portfolio_id, ts, ts + INTERVAL 1 MINUTE AS minute_end FROM grid)
SELECT g.portfolio_id, g.ts, c.equity
FROM ends AS g ASOF LEFT JOIN clean_curves AS c
  ON c.portfolio_id = g.portfolio_id AND g.minute_end > c.ts
