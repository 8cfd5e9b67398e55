-- Strategy trades that also exit at the next open once the z-score is back at or above zero.
WITH entries AS (
    SELECT symbol, session, min(bar_idx) AS s, arg_min(exec_price, bar_idx) AS entry_price,
           any_value(max_len) AS max_len
    FROM entry_signals WHERE reason = 'signal' GROUP BY symbol, session
),
barriers AS (
    SELECT e.symbol, e.session, b.bar_idx, b.open, b.ts, 0 AS priority,
           CASE WHEN b.open / e.entry_price - 1 <= -0.022::DOUBLE THEN 'stop' ELSE 'target' END AS kind
    FROM entries AS e JOIN clean_bars AS b ON e.symbol = b.symbol AND e.session = b.session
    WHERE b.bar_idx > e.s + 1 AND b.bar_idx <= e.max_len - 6 AND b.open > 0
      AND (b.open / e.entry_price - 1 <= -0.022::DOUBLE OR b.open / e.entry_price - 1 >= 0.10::DOUBLE)
),
reverts AS (
    SELECT e.symbol, e.session, n.bar_idx, n.open, n.ts, 1 AS priority, 'revert' AS kind
    FROM entries AS e
    JOIN bar_indicators AS z ON z.symbol = e.symbol AND z.session = e.session
    JOIN clean_bars AS n ON n.symbol = e.symbol AND n.session = e.session AND n.bar_idx = z.bar_idx + 1
    WHERE z.bar_idx >= e.s + 1 AND z.z >= 0 AND n.open > 0 AND n.bar_idx <= e.max_len - 6
),
candidates AS (SELECT * FROM barriers UNION ALL SELECT * FROM reverts),
first_hit AS (
    SELECT symbol, session, arg_min(bar_idx, (bar_idx, priority)) AS j, arg_min(open, (bar_idx, priority)) AS o,
           arg_min(ts, (bar_idx, priority)) AS t, arg_min(kind, (bar_idx, priority)) AS kind
    FROM candidates GROUP BY symbol, session
),
last_close AS (
    SELECT symbol, session, arg_max(close, bar_idx) AS c
    FROM clean_bars WHERE close IS NOT NULL GROUP BY symbol, session
)
SELECT e.symbol, e.session, (e.s + 1)::INTEGER AS entry_idx,
       coalesce(h.j, e.max_len - 5)::INTEGER AS exit_idx,
       coalesce(h.t, e.session::TIMESTAMP + INTERVAL 16 HOUR) AS exit_time,
       coalesce(h.o, c.c) AS exit_price,
       (coalesce(h.o, c.c) - e.entry_price) * floor(50000.0::DOUBLE / e.entry_price)::BIGINT AS pnl,
       coalesce(h.kind, 'close') AS exit_reason
FROM entries AS e
LEFT JOIN first_hit AS h ON e.symbol = h.symbol AND e.session = h.session
LEFT JOIN last_close AS c ON e.symbol = c.symbol AND e.session = c.session
