-- Run ticker list against the bar folder: listing, lowest rank, repeats and sessions with a chosen file.
WITH u AS (
    SELECT upper(trim(symbol)) AS symbol, min(symbol_rank) AS min_rank, count(*) AS n_listed
    FROM universe GROUP BY 1
),
s AS (SELECT upper(trim(symbol)) AS symbol, count(*) AS n_sessions FROM chosen_bar_files GROUP BY 1)
SELECT coalesce(u.symbol, s.symbol) AS symbol, u.symbol IS NOT NULL AS in_universe, u.min_rank,
       coalesce(u.n_listed, 0) AS n_listed, coalesce(s.n_sessions, 0) AS n_sessions
FROM u FULL OUTER JOIN s ON u.symbol = s.symbol
