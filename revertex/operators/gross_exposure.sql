-- Gross exposure and open positions before each step's trades, marked at the next bar's open.
WITH steps AS (
    SELECT session, unnest(generate_series(3, max_len - 7)) AS step FROM session_lengths WHERE max_len > 9
),
counted AS (
    SELECT s.session, s.step, t.shares * CASE WHEN b.open > 0 THEN b.open ELSE t.entry_price END AS value
    FROM steps AS s
    JOIN strategy_trades AS t ON t.session = s.session AND t.entry_idx < s.step + 1 AND s.step + 1 <= t.exit_idx
    LEFT JOIN clean_bars AS b ON b.symbol = t.symbol AND b.session = t.session AND b.bar_idx = s.step + 1
)
SELECT s.session, s.step::INTEGER AS step, coalesce(sum(c.value), 0) AS exposure, count(c.value) AS n_open
FROM steps AS s LEFT JOIN counted AS c ON c.session = s.session AND c.step = s.step
GROUP BY s.session, s.step
