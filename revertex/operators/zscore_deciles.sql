-- Later returns of bars by decile of their z-score, equal scores sharing a decile.
WITH prices AS (
    SELECT symbol, session, bar_idx, lead(open) OVER s AS fill,
           last_value(close IGNORE NULLS) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_close
    FROM clean_bars WINDOW s AS (PARTITION BY symbol, session ORDER BY bar_idx)
), scored AS (
    SELECT round(i.z, 6) AS z, CASE WHEN p.fill > 0 THEN p.last_close / p.fill - 1 END AS ret
    FROM bar_indicators AS i JOIN prices AS p USING (symbol, session, bar_idx) WHERE i.z IS NOT NULL
), ranked AS (
    SELECT *, (10 * (rank() OVER (ORDER BY z) - 1)) // count(*) OVER () + 1 AS decile FROM scored
)
SELECT decile::INTEGER AS decile, count(*) AS n_bars, min(z) AS min_z, max(z) AS max_z, count(ret) AS n_returns,
       avg(ret) AS avg_return, count(*) FILTER (WHERE ret > 0) / nullif(count(ret), 0) AS win_rate
FROM ranked GROUP BY decile
