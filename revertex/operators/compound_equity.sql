-- Session-by-session compounding: each traded session sizes at 5% of the equity earlier sessions left.
WITH RECURSIVE numbered AS (
    SELECT session, row_number() OVER (ORDER BY session) AS k FROM (SELECT DISTINCT session FROM strategy_trades) AS d
),
legs AS (
    SELECT n.k, t.entry_price, t.exit_price * 0.9993 - t.entry_price * 1.0007 AS unit_net
    FROM strategy_trades AS t JOIN numbered AS n USING (session)
),
steps(k, opening) AS (
    SELECT 1, 1000000::DOUBLE
    UNION ALL
    SELECT s.k + 1,
           s.opening + (SELECT sum(floor(0.05 * s.opening / l.entry_price) * l.unit_net) FROM legs AS l WHERE l.k = s.k)
    FROM steps AS s WHERE s.k < (SELECT max(k) FROM numbered)
)
SELECT n.session, s.opening AS opening_equity,
       (SELECT count(*) FROM legs AS l WHERE l.k = s.k) AS n_trades,
       (SELECT sum(floor(0.05 * s.opening / l.entry_price) * l.unit_net) FROM legs AS l WHERE l.k = s.k) AS net_pnl,
       s.opening + (SELECT sum(floor(0.05 * s.opening / l.entry_price) * l.unit_net) FROM legs AS l WHERE l.k = s.k)
           AS closing_equity
FROM steps AS s JOIN numbered AS n USING (k)
