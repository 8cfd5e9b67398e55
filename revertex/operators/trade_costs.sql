-- Buy cost and sale proceeds at 0.07% per side, and profit after costs.
SELECT trade_id, portfolio_id,
       shares * entry_price * 1.0007::DOUBLE AS buy_cost,
       shares * exit_price * 0.9993::DOUBLE AS proceeds,
       shares * exit_price * 0.9993::DOUBLE - shares * entry_price * 1.0007::DOUBLE AS net_pnl
FROM unique_trades WHERE exit_price IS NOT NULL
