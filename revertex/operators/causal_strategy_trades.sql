-- Causal trades: the strategy's exits on the first causal signal of each symbol-session.
WITH entries AS (
    SELECT symbol, session, min(bar_idx) AS s, arg_min(exec_price, bar_idx) AS entry_price,
           arg_min(exec_ts, bar_idx) AS entry_time, arg_min(z, bar_idx) AS z_score, any_value(max_len) AS max_len
    FROM causal_entry_signals WHERE reason = 'signal' GROUP BY symbol, session
),
hits AS (
    SELECT e.symbol, e.session, b.bar_idx, b.open, b.ts,
           CASE WHEN b.open / e.entry_price - 1 <= -0.022::DOUBLE THEN 'stop' ELSE 'target' END AS kind
    FROM entries AS e JOIN clean_bars AS b ON e.symbol = b.symbol AND e.session = b.session
    WHERE b.bar_idx > e.s + 1 AND b.bar_idx <= e.max_len - 6 AND b.open > 0
      AND (b.open / e.entry_price - 1 <= -0.022::DOUBLE OR b.open / e.entry_price - 1 >= 0.10::DOUBLE)
),
first_hit AS (
    SELECT symbol, session, min(bar_idx) AS j, arg_min(open, bar_idx) AS o,
           arg_min(ts, bar_idx) AS t, arg_min(kind, bar_idx) AS kind
    FROM hits GROUP BY symbol, session
),
last_close AS (
    SELECT symbol, session, arg_max(close, bar_idx) AS c
    FROM clean_bars WHERE close IS NOT NULL GROUP BY symbol, session
),
joined AS (
    SELECT e.symbol, e.session, (e.s + 1)::INTEGER AS entry_idx,
           coalesce(h.j, e.max_len - 5)::INTEGER AS exit_idx,
           e.entry_time,
           coalesce(h.t, e.session::TIMESTAMP + INTERVAL 16 HOUR) AS exit_time,
           e.entry_price, coalesce(h.o, c.c) AS exit_price,
           floor(50000.0::DOUBLE / e.entry_price)::BIGINT AS shares,
           e.z_score, coalesce(h.kind, 'close') AS exit_reason
    FROM entries AS e
    LEFT JOIN first_hit AS h ON e.symbol = h.symbol AND e.session = h.session
    LEFT JOIN last_close AS c ON e.symbol = c.symbol AND e.session = c.session
)
SELECT symbol, session, entry_idx, exit_idx, entry_time, exit_time, entry_price, exit_price, shares,
       (exit_price - entry_price) * shares AS pnl, (exit_price - entry_price) / entry_price AS pnl_pct,
       z_score, exit_reason
FROM joined
