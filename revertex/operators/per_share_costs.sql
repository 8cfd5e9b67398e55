-- Commission 0.001 and slippage 0.01 dollars per share on each side of every exited trade.
SELECT trade_id, portfolio_id, 2 * shares * (0.001 + 0.01) AS cost,
       (exit_price - entry_price) * shares AS gross_pnl,
       (exit_price - entry_price) * shares - 2 * shares * (0.001 + 0.01) AS net_pnl
FROM unique_trades WHERE exit_price IS NOT NULL
