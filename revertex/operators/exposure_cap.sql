-- Orders trimmed so requested notional stays within 2.2 times one million, in time then rank order.
SELECT symbol, session, entry_idx, symbol_rank, shares, room, final_shares, final_shares = 0 AS size_fail,
       entry_price
FROM (
    SELECT *, least(shares, floor(room / entry_price))::BIGINT AS final_shares
    FROM (
        SELECT p.symbol, p.session, p.entry_idx, r.symbol_rank, p.shares, p.entry_price,
               greatest(0, 2.2 * 1000000 - coalesce(sum(p.shares * p.entry_price) OVER (
                   PARTITION BY p.session ORDER BY p.entry_idx, r.symbol_rank
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS room
        FROM position_sizing AS p JOIN universe_ranks AS r USING (symbol)
        WHERE NOT p.size_fail
    ) AS a
) AS b
