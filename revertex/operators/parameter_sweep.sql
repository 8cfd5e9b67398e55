-- Trade outcomes for every (z_entry, stop_pct, target_pct) of the default grid, all on one bar set.
WITH grid AS (
    SELECT z.v AS z_entry, s.v AS stop_pct, t.v AS target_pct
    FROM (VALUES (0.5), (0.65), (1.0), (1.5)) AS z(v), (VALUES (0.01), (0.022)) AS s(v),
         (VALUES (0.02), (0.10)) AS t(v)
),
ranks AS (SELECT upper(trim(symbol)) AS symbol, min(symbol_rank) AS symbol_rank FROM universe GROUP BY 1),
ub AS (SELECT i.* FROM bar_indicators AS i JOIN ranks AS r ON i.symbol = r.symbol),
lens AS (
    SELECT session, max(n) AS max_len
    FROM (SELECT session, symbol, count(*) AS n FROM ub GROUP BY session, symbol) AS t GROUP BY session
),
framed AS (
    SELECT ub.*,
           lead(open) OVER (PARTITION BY symbol, session ORDER BY bar_idx) AS exec_price,
           lead(bar_idx) OVER (PARTITION BY symbol, session ORDER BY bar_idx) IS NOT NULL AS has_next,
           median(volume) OVER (PARTITION BY symbol, session) AS m
    FROM ub
),
passes AS (
    SELECT f.symbol, f.session, f.bar_idx, f.z, f.exec_price, l.max_len
    FROM framed AS f
    JOIN lens AS l ON f.session = l.session
    LEFT JOIN daily_trend AS d ON f.symbol = d.symbol AND f.session = d.session
    WHERE l.max_len > 9 AND f.bar_idx BETWEEN 3 AND l.max_len - 7
      AND f.has_next AND coalesce(f.exec_price > 0, false)
      AND coalesce(f.m > 0 AND f.vol15 >= 0.35::DOUBLE * f.m, false)
      AND coalesce(d.daily_close > d.daily_sma, false)
),
entries AS (
    SELECT g.z_entry, g.stop_pct, g.target_pct, p.symbol, p.session, min(p.bar_idx) AS s,
           arg_min(p.exec_price, p.bar_idx) AS entry_price, any_value(p.max_len) AS max_len
    FROM grid AS g JOIN passes AS p ON p.z IS NOT NULL AND p.z <= -g.z_entry
    GROUP BY g.z_entry, g.stop_pct, g.target_pct, p.symbol, p.session
),
hits AS (
    SELECT e.z_entry, e.stop_pct, e.target_pct, e.symbol, e.session, min(b.bar_idx) AS j,
           arg_min(b.open, b.bar_idx) AS o,
           arg_min(CASE WHEN b.open / e.entry_price - 1 <= -e.stop_pct THEN 'stop' ELSE 'target' END, b.bar_idx)
               AS kind
    FROM entries AS e JOIN clean_bars AS b ON e.symbol = b.symbol AND e.session = b.session
    WHERE b.bar_idx > e.s + 1 AND b.bar_idx <= e.max_len - 6 AND b.open > 0
      AND (b.open / e.entry_price - 1 <= -e.stop_pct OR b.open / e.entry_price - 1 >= e.target_pct)
    GROUP BY e.z_entry, e.stop_pct, e.target_pct, e.symbol, e.session
),
last_close AS (
    SELECT symbol, session, arg_max(close, bar_idx) AS c
    FROM clean_bars WHERE close IS NOT NULL GROUP BY symbol, session
),
trades AS (
    SELECT e.z_entry, e.stop_pct, e.target_pct, coalesce(h.kind, 'close') AS exit_reason,
           (coalesce(h.o, c.c) - e.entry_price) * floor(50000.0::DOUBLE / e.entry_price)::BIGINT AS pnl
    FROM entries AS e
    LEFT JOIN hits AS h USING (z_entry, stop_pct, target_pct, symbol, session)
    LEFT JOIN last_close AS c ON e.symbol = c.symbol AND e.session = c.session
)
SELECT g.z_entry, g.stop_pct, g.target_pct, count(t.exit_reason) AS n_trades,
       count(*) FILTER (WHERE t.exit_reason = 'stop') AS n_stops,
       count(*) FILTER (WHERE t.exit_reason = 'target') AS n_targets,
       count(*) FILTER (WHERE t.exit_reason = 'close') AS n_closes,
       coalesce(sum(t.pnl), 0) AS total_pnl,
       avg(CASE WHEN t.pnl IS NOT NULL THEN (t.pnl > 0)::DOUBLE END) AS win_rate
FROM grid AS g LEFT JOIN trades AS t USING (z_entry, stop_pct, target_pct)
GROUP BY g.z_entry, g.stop_pct, g.target_pct
