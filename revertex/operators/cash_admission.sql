-- Orders admitted against one million of cash per session; the first rejection blocks the rest.
WITH rows AS (
    SELECT symbol, session, entry_idx, symbol_rank, final_shares * entry_price * 1.0007 AS cost,
           1000000 - coalesce(sum(final_shares * entry_price * 1.0007) OVER (
               PARTITION BY session ORDER BY entry_idx, symbol_rank
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS avail
    FROM exposure_cap WHERE NOT size_fail
),
judged AS (
    SELECT *, CASE WHEN cost > avail THEN 'cash_fail' WHEN cost > 0.75 * avail THEN 'size_fail'
                   ELSE 'admitted' END AS own
    FROM rows
)
SELECT symbol, session, entry_idx, symbol_rank, cost, avail,
       CASE WHEN coalesce(max(CASE WHEN own <> 'admitted' THEN 1 ELSE 0 END) OVER (
                PARTITION BY session ORDER BY entry_idx, symbol_rank
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 1
            THEN 'blocked' ELSE own END AS status
FROM judged
