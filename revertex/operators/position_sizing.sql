-- Volatility-based shares on one million of equity: 3.5% risk budget, capped at 5% of equity.
SELECT symbol, session, entry_idx, entry_price, risk, shares, shares = 0 AS size_fail
FROM (
    SELECT t.symbol, t.session, t.entry_idx, t.entry_price,
           greatest(i.atr, t.entry_price * i.volatility, 1e-4) AS risk,
           least(floor(0.035 * 1000000 / greatest(i.atr, t.entry_price * i.volatility, 1e-4)),
                 floor(0.05 * 1000000 / t.entry_price))::BIGINT AS shares
    FROM strategy_trades AS t
    LEFT JOIN bar_indicators AS i
      ON i.symbol = t.symbol AND i.session = t.session AND i.bar_idx = t.entry_idx - 1
) AS s
