-- One row per logged trade_id (repeats are copies), symbol trimmed and upper-cased.
SELECT trade_id, any_value(portfolio_id) AS portfolio_id, upper(trim(any_value(symbol))) AS symbol,
       any_value(entry_time) AS entry_time, any_value(exit_time) AS exit_time,
       any_value(entry_price) AS entry_price, any_value(exit_price) AS exit_price,
       any_value(shares) AS shares, any_value(pnl) AS pnl, any_value(pnl_pct) AS pnl_pct,
       any_value(z_score) AS z_score, any_value(exit_reason) AS exit_reason
FROM trade_log GROUP BY trade_id
