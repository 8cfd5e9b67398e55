-- Equity after every step: cash after the legs up to the fill bar plus open positions at that bar's open.
WITH steps AS (
    SELECT session, unnest(generate_series(3, max_len - 7)) AS step FROM session_lengths WHERE max_len > 9
),
legs AS (SELECT session, bar_idx, amount FROM cash_ledger),
opening AS (
    SELECT s.session, 1000000 + coalesce((SELECT sum(l.amount) FROM legs AS l WHERE l.session < s.session), 0)
           AS opening
    FROM (SELECT DISTINCT session FROM steps) AS s
),
cash AS (
    SELECT s.session, s.step, o.opening + coalesce(sum(l.amount), 0) AS cash
    FROM steps AS s JOIN opening AS o USING (session)
    LEFT JOIN legs AS l ON l.session = s.session AND l.bar_idx <= s.step + 1
    GROUP BY s.session, s.step, o.opening
),
held AS (
    SELECT s.session, s.step, sum(t.shares * CASE WHEN b.open > 0 THEN b.open ELSE t.entry_price END) AS held,
           count(*) AS n_open
    FROM steps AS s
    JOIN strategy_trades AS t ON t.session = s.session AND t.entry_idx <= s.step + 1 AND s.step + 1 < t.exit_idx
    LEFT JOIN clean_bars AS b ON b.symbol = t.symbol AND b.session = t.session AND b.bar_idx = s.step + 1
    GROUP BY s.session, s.step
),
times AS (
    SELECT b.session, b.bar_idx - 1 AS step, arg_min(b.ts, r.symbol_rank) AS ts
    FROM clean_bars AS b JOIN universe_ranks AS r USING (symbol) GROUP BY b.session, b.bar_idx
)
SELECT c.session, c.step::INTEGER AS step, tm.ts, c.cash, coalesce(h.n_open, 0) AS n_open,
       c.cash + coalesce(h.held, 0) AS equity
FROM cash AS c
LEFT JOIN held AS h ON h.session = c.session AND h.step = c.step
LEFT JOIN times AS tm ON tm.session = c.session AND tm.step = c.step
