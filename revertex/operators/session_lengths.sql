-- Largest bar count of any listed symbol per session.
SELECT session, max(n) AS max_len
FROM (SELECT symbol, session, count(*) AS n FROM clean_bars JOIN universe_ranks USING (symbol)
      GROUP BY symbol, session) AS c
GROUP BY session
