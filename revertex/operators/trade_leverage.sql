-- Each trade with its portfolio's latest equity at or before entry.
SELECT t.trade_id, t.portfolio_id, t.entry_time, p.ts AS equity_ts, p.equity, t.shares * t.entry_price AS notional,
       CASE WHEN p.equity > 0 THEN t.shares * t.entry_price / p.equity END AS leverage,
       CASE WHEN p.equity > 0 THEN t.shares * t.entry_price / p.equity > 0.05 END AS over_cap
FROM unique_trades AS t
ASOF LEFT JOIN clean_curves AS p ON t.portfolio_id = p.portfolio_id AND t.entry_time >= p.ts
