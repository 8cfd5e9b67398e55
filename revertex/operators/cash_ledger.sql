-- Running cash through every buy and sale of the strategy's trades on one million of capital.
WITH legs AS (
    SELECT t.symbol, t.session, 'buy' AS leg, t.entry_idx AS bar_idx, 1 AS leg_order, r.symbol_rank,
           -(t.shares * t.entry_price * 1.0007) AS amount
    FROM strategy_trades AS t JOIN universe_ranks AS r USING (symbol)
    UNION ALL
    SELECT t.symbol, t.session, 'sell' AS leg, t.exit_idx AS bar_idx, 0 AS leg_order, r.symbol_rank,
           t.shares * t.exit_price * 0.9993 AS amount
    FROM strategy_trades AS t JOIN universe_ranks AS r USING (symbol)
),
opening AS (
    SELECT session, 1000000 + coalesce(sum(net) OVER (ORDER BY session
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening
    FROM (SELECT session, sum(amount) AS net FROM legs GROUP BY session) AS n
)
SELECT l.symbol, l.session, l.leg, l.bar_idx::INTEGER AS bar_idx, l.amount,
       o.opening + sum(l.amount) OVER (PARTITION BY l.session ORDER BY l.bar_idx, l.leg_order, l.symbol_rank
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance,
       o.opening + sum(l.amount) OVER (PARTITION BY l.session ORDER BY l.bar_idx, l.leg_order, l.symbol_rank
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) < 0.01 * 1000000 AS low_cash
FROM legs AS l JOIN opening AS o USING (session)
