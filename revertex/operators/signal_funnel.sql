-- Diagnostic counters of the run: entries, exit kinds and the candidate bars each gate rejected.
WITH firsts AS (SELECT symbol, session, entry_idx - 1 AS sig FROM strategy_trades),
gated AS (
    SELECT e.reason, f.sig IS NULL OR e.bar_idx < f.sig AS before_entry
    FROM entry_signals AS e LEFT JOIN firsts AS f USING (symbol, session)
),
lengths AS (SELECT session, max(n) AS max_len FROM (SELECT symbol, session, count(*) AS n FROM clean_bars
            JOIN universe_ranks USING (symbol) GROUP BY symbol, session) AS c GROUP BY session),
active AS (
    SELECT coalesce(sum(l.max_len - 9), 0) AS steps
    FROM (SELECT DISTINCT symbol, session FROM clean_bars JOIN universe_ranks USING (symbol)) AS s
    JOIN lengths AS l USING (session) WHERE l.max_len > 9
)
SELECT 'entries' AS counter, (SELECT count(*) FROM strategy_trades) AS n
UNION ALL SELECT 'intraday_exits', (SELECT count(*) FROM strategy_trades WHERE exit_reason IN ('stop', 'target'))
UNION ALL SELECT 'eod_closes', (SELECT count(*) FROM strategy_trades WHERE exit_reason = 'close')
UNION ALL SELECT 'z_fail', (SELECT count(*) FROM gated WHERE reason = 'z_fail' AND before_entry)
UNION ALL SELECT 'vol_fail', (SELECT count(*) FROM gated WHERE reason = 'vol_fail' AND before_entry)
UNION ALL SELECT 'trend_fail', (SELECT count(*) FROM gated WHERE reason = 'trend_fail' AND before_entry)
UNION ALL SELECT 'confirm_fail', (SELECT count(*) FROM gated WHERE reason = 'confirm_fail' AND before_entry)
UNION ALL SELECT 'size_fail', 0
UNION ALL SELECT 'cash_fail', 0
UNION ALL SELECT 'price_fail', (SELECT count(*) FROM gated WHERE reason = 'price_fail')
UNION ALL SELECT 'missing_data', (SELECT steps FROM active) - (SELECT count(*) FROM gated WHERE reason <> 'missing_data')
