"""Reference SQL of the queries, as plain SQL over the raw tables.

Each ``.sql`` file beside an operator module states one intermediate table as
a single query over the raw tables and earlier intermediates.  ``query``
chains them with ``WITH`` so the result runs standalone in any SQL engine
that has the raw tables as views (DuckDB in the tests).  The SQL states what
a query returns; the Spark code is the implementation.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent

# Intermediate table -> (file, tables it reads besides the raw ones).
TABLES: dict[str, tuple[str, list[str]]] = {
    "chosen_bar_files": ("sources/chosen_bar_files.sql", []),
    "raw_bar_times": ("sources/raw_bar_times.sql", []),
    "clean_bars": ("sources/clean_bars.sql", ["raw_bar_times", "chosen_bar_files"]),
    "bar_indicators": ("operators/bar_indicators.sql", ["clean_bars"]),
    "daily_trend": ("operators/daily_trend.sql", ["clean_bars"]),
    "entry_signals": ("operators/entry_signals.sql", ["bar_indicators", "daily_trend"]),
    "strategy_trades": ("operators/strategy_trades.sql", ["entry_signals", "clean_bars"]),
    "unique_trades": ("operators/unique_trades.sql", []),
    "trade_stats": ("operators/trade_stats.sql", ["unique_trades"]),
    "profit_factor": ("operators/profit_factor.sql", ["unique_trades"]),
    "trade_costs": ("operators/trade_costs.sql", ["unique_trades"]),
    "exit_reason_summary": ("operators/exit_reason_summary.sql", ["unique_trades"]),
    "first_trades": ("operators/first_trades.sql", ["unique_trades"]),
    "clean_curves": ("operators/clean_curves.sql", []),
    "drawdown_series": ("operators/drawdown_series.sql", ["clean_curves"]),
    "performance_summary": ("operators/performance_summary.sql", ["clean_curves", "drawdown_series"]),
    "equity_returns": ("operators/equity_returns.sql", ["clean_curves"]),
    "period_returns": ("operators/period_returns.sql", ["clean_curves"]),
    "annualized_volatility": ("operators/annualized_volatility.sql", ["period_returns"]),
    "sortino": ("operators/sortino.sql", ["period_returns"]),
    "pnl_histogram": ("operators/pnl_histogram.sql", ["unique_trades"]),
    "traded_symbols": ("operators/traded_symbols.sql", ["unique_trades"]),
    "symbol_performance": ("operators/symbol_performance.sql", ["unique_trades"]),
    "per_share_costs": ("operators/per_share_costs.sql", ["unique_trades"]),
    "trade_markers": ("operators/trade_markers.sql", ["unique_trades"]),
    "session_summary": ("operators/session_summary.sql", ["clean_bars"]),
    "liquidity_filter": ("operators/liquidity_filter.sql", ["clean_bars"]),
    "conflicting_bars": ("operators/conflicting_bars.sql", ["clean_bars"]),
    "late_bar_files": ("sources/late_bar_files.sql", ["chosen_bar_files"]),
    "rolling_returns": ("operators/rolling_returns.sql", ["period_returns"]),
    "drop_bad_prices": ("operators/drop_bad_prices.sql", ["clean_bars"]),
    "resample_bars": ("operators/resample_bars.sql", ["clean_bars"]),
    "select_period": ("operators/select_period.sql", ["clean_bars"]),
    "empty_bar_files": ("sources/empty_bar_files.sql", ["chosen_bar_files", "raw_bar_times"]),
    "ticker_delivery_profile": ("sources/ticker_delivery_profile.sql", ["chosen_bar_files"]),
    "universe_reconcile": ("sources/universe_reconcile.sql", ["chosen_bar_files"]),
    "trading_calendar": ("operators/trading_calendar.sql", []),
    "bar_coverage": ("operators/bar_coverage.sql", ["clean_bars"]),
    "drawdown_episodes": ("operators/drawdown_episodes.sql", ["drawdown_series"]),
    "benchmark_comparison": ("operators/benchmark_comparison.sql", ["period_returns"]),
    "trade_report": ("operators/trade_report.sql", ["unique_trades", "daily_trend"]),
    "traded_closes": ("operators/traded_closes.sql", ["daily_trend", "traded_symbols"]),
    "universe_ranks": ("operators/universe_ranks.sql", []),
    "max_positions": ("operators/max_positions.sql", ["strategy_trades", "universe_ranks"]),
    "position_sizing": ("operators/position_sizing.sql", ["strategy_trades", "bar_indicators"]),
    "exposure_cap": ("operators/exposure_cap.sql", ["position_sizing", "universe_ranks"]),
    "cash_admission": ("operators/cash_admission.sql", ["exposure_cap"]),
    "cash_ledger": ("operators/cash_ledger.sql", ["strategy_trades", "universe_ranks"]),
    "signal_funnel": ("operators/signal_funnel.sql", ["strategy_trades", "entry_signals", "universe_ranks"]),
    "rank_portfolios": ("operators/rank_portfolios.sql", ["performance_summary"]),
    "time_stop_exits": ("operators/time_stop_exits.sql", ["entry_signals", "clean_bars"]),
    "mean_reversion_exits": ("operators/mean_reversion_exits.sql", ["entry_signals", "clean_bars",
                                                                    "bar_indicators"]),
    "short_entry_signals": ("operators/short_entry_signals.sql", ["bar_indicators", "daily_trend"]),
    "short_side_trades": ("operators/short_side_trades.sql", ["short_entry_signals", "clean_bars"]),
    "curve_summary": ("operators/curve_summary.sql", ["clean_curves"]),
    "resample_equity": ("operators/resample_equity.sql", ["clean_curves"]),
    "causal_bar_indicators": ("operators/causal_bar_indicators.sql", ["clean_bars"]),
    "causal_entry_signals": ("operators/causal_entry_signals.sql", ["causal_bar_indicators", "daily_trend"]),
    "causal_strategy_trades": ("operators/causal_strategy_trades.sql", ["causal_entry_signals", "clean_bars"]),
    "session_lengths": ("operators/session_lengths.sql", ["clean_bars", "universe_ranks"]),
    "gross_exposure": ("operators/gross_exposure.sql", ["session_lengths", "strategy_trades"]),
    "mark_to_market": ("operators/mark_to_market.sql", ["session_lengths", "strategy_trades", "cash_ledger"]),
    "position_marks": ("operators/position_marks.sql", ["unique_trades", "clean_bars"]),
    "compound_equity": ("operators/compound_equity.sql", ["strategy_trades"]),
    "parameter_sweep": ("operators/parameter_sweep.sql", ["bar_indicators", "daily_trend", "clean_bars"]),
    "strategy_equity_curve": ("operators/strategy_equity_curve.sql", ["universe_ranks", "clean_bars",
                                                                      "mark_to_market", "cash_ledger"]),
    "trade_leverage": ("operators/trade_leverage.sql", ["unique_trades", "clean_curves"]),
    "profit_subtotals": ("operators/profit_subtotals.sql", ["unique_trades"]),
    "peak_positions": ("operators/peak_positions.sql", ["unique_trades"]),
    "fill_quality": ("operators/fill_quality.sql", ["unique_trades", "clean_bars"]),
    "zscore_deciles": ("operators/zscore_deciles.sql", ["clean_bars", "bar_indicators"]),
    "price_spikes": ("operators/price_spikes.sql", ["clean_bars", "strategy_trades"]),
    "redelivery_changes": ("sources/redelivery_changes.sql", ["raw_bar_times", "chosen_bar_files"]),
    "bar_quality_report": ("sources/bar_quality_report.sql", ["chosen_bar_files", "raw_bar_times",
                                                               "clean_bars"]),
}

# Registered query -> (intermediate table, output columns).
QUERIES: dict[str, tuple[str, list[str]]] = {
    "select_bar_files": ("chosen_bar_files", ["symbol", "session", "path", "n_candidates"]),
    "parse_bar_times": ("raw_bar_times", ["file_path", "ts", "open", "high", "low", "close", "volume"]),
    "ingest_bars": ("clean_bars", ["symbol", "session", "bar_idx", "ts", "open", "high", "low", "close",
                                   "volume", "ms_of_day"]),
    "intraday_indicators": ("bar_indicators", ["symbol", "session", "bar_idx", "ts", "close", "ret",
                                               "roll_mean", "roll_std", "z", "vol15", "atr", "volatility"]),
    "daily_trend": ("daily_trend", ["symbol", "session", "daily_close", "daily_sma"]),
    "entry_signals": ("entry_signals", ["symbol", "session", "bar_idx", "z", "exec_price", "exec_ts",
                                        "reason"]),
    "strategy_trades": ("strategy_trades", ["symbol", "session", "entry_idx", "exit_idx", "entry_time",
                                            "exit_time", "entry_price", "exit_price", "shares", "pnl",
                                            "pnl_pct", "z_score", "exit_reason"]),
    "trade_stats": ("trade_stats", ["portfolio_id", "n_trades", "wins", "win_rate", "avg_win",
                                    "avg_loss", "total_pnl"]),
    "profit_factor": ("profit_factor", ["portfolio_id", "gross_profit", "gross_loss", "profit_factor"]),
    "trade_costs": ("trade_costs", ["trade_id", "portfolio_id", "buy_cost", "proceeds", "net_pnl"]),
    "exit_reason_summary": ("exit_reason_summary", ["portfolio_id", "exit_reason", "n_trades",
                                                    "total_pnl", "avg_pnl_pct"]),
    "first_trades": ("first_trades", ["portfolio_id", "position", "trade_id", "symbol", "entry_time",
                                      "exit_time", "entry_price", "exit_price", "pnl"]),
    "load_equity_curves": ("clean_curves", ["portfolio_id", "ts", "equity"]),
    "drawdown_series": ("drawdown_series", ["portfolio_id", "ts", "equity", "peak", "drawdown"]),
    "performance_summary": ("performance_summary", ["portfolio_id", "total_return",
                                                    "annualized_return", "max_drawdown", "sharpe"]),
    "equity_returns": ("equity_returns", ["portfolio_id", "ts", "ret"]),
    "period_returns": ("period_returns", ["portfolio_id", "kind", "period_start", "ret", "profitable"]),
    "annualized_volatility": ("annualized_volatility", ["portfolio_id", "n_days", "volatility"]),
    "sortino": ("sortino", ["portfolio_id", "sortino"]),
    "pnl_histogram": ("pnl_histogram", ["portfolio_id", "bin", "bin_lo", "bin_hi", "n"]),
    "traded_symbols": ("traded_symbols", ["portfolio_id", "symbol", "n_trades"]),
    "symbol_performance": ("symbol_performance", ["symbol", "n_trades", "closed", "total_pnl", "win_rate",
                                                  "avg_pnl_pct", "n_portfolios"]),
    "per_share_costs": ("per_share_costs", ["trade_id", "portfolio_id", "cost", "gross_pnl", "net_pnl"]),
    "trade_markers": ("trade_markers", ["trade_id", "kind", "symbol", "ts", "price"]),
    "session_summary": ("session_summary", ["symbol", "session", "n_bars", "first_ts", "last_ts", "day_open",
                                            "day_high", "day_low", "day_close", "total_volume",
                                            "median_volume", "max_len"]),
    "liquidity_filter": ("liquidity_filter", ["symbol", "avg_session_volume", "n_sessions"]),
    "conflicting_bars": ("conflicting_bars", ["symbol", "session", "ts", "n_rows", "n_versions"]),
    "late_bar_files": ("late_bar_files", ["path", "symbol", "session", "modified_ts", "delay_days",
                                          "is_chosen"]),
    "rolling_returns": ("rolling_returns", ["portfolio_id", "period_start", "rolling_ret"]),
    "drop_bad_prices": ("drop_bad_prices", ["symbol", "session", "bar_idx", "ts", "open", "high", "low",
                                            "close", "volume"]),
    "resample_bars": ("resample_bars", ["symbol", "session", "bucket_ts", "open", "high", "low", "close",
                                        "volume", "n_bars"]),
    "select_period": ("select_period", ["symbol", "symbol_rank", "session", "bar_idx", "ts", "open", "high",
                                        "low", "close", "volume"]),
    "empty_bar_files": ("empty_bar_files", ["path", "symbol", "session", "n_rows", "reason"]),
    "ticker_delivery_profile": ("ticker_delivery_profile", ["symbol", "n_files", "n_rows", "row_share",
                                                            "chosen_rows"]),
    "universe_reconcile": ("universe_reconcile", ["symbol", "in_universe", "min_rank", "n_listed",
                                                  "n_sessions"]),
    "trading_calendar": ("trading_calendar", ["session", "is_open", "close_ts"]),
    "bar_coverage": ("bar_coverage", ["symbol", "session", "expected", "present", "missing"]),
    "drawdown_episodes": ("drawdown_episodes", ["portfolio_id", "start_ts", "peak_ts", "peak", "trough_ts",
                                                "depth", "end_ts", "days"]),
    "benchmark_comparison": ("benchmark_comparison", ["portfolio_id", "n_days", "excess_return",
                                                      "correlation", "beta"]),
    "trade_report_export": ("trade_report", ["portfolio_id", "trade_id", "TimeOfSignal", "Ticker",
                                             "EntryPrice", "StopLoss", "TargetPrice", "RealizedPnL",
                                             "DailySMAValue", "ZScore"]),
    "traded_closes": ("traded_closes", ["symbol", "session", "daily_close"]),
    "max_positions": ("max_positions", ["symbol", "session", "entry_idx", "symbol_rank", "slot",
                                        "entry_price", "exit_price", "pnl"]),
    "position_sizing": ("position_sizing", ["symbol", "session", "entry_idx", "entry_price", "risk",
                                            "shares", "size_fail"]),
    "exposure_cap": ("exposure_cap", ["symbol", "session", "entry_idx", "symbol_rank", "shares", "room",
                                      "final_shares", "size_fail"]),
    "cash_admission": ("cash_admission", ["symbol", "session", "entry_idx", "symbol_rank", "cost",
                                          "avail", "status"]),
    "cash_ledger": ("cash_ledger", ["symbol", "session", "leg", "bar_idx", "amount", "balance", "low_cash"]),
    "signal_funnel": ("signal_funnel", ["counter", "n"]),
    "rank_portfolios": ("rank_portfolios", ["rank", "portfolio_id", "sharpe", "total_return", "max_drawdown"]),
    "time_stop_exits": ("time_stop_exits", ["symbol", "session", "entry_idx", "exit_idx", "exit_time",
                                            "exit_price", "pnl", "exit_reason"]),
    "mean_reversion_exits": ("mean_reversion_exits", ["symbol", "session", "entry_idx", "exit_idx",
                                                      "exit_time", "exit_price", "pnl", "exit_reason"]),
    "short_side_trades": ("short_side_trades", ["symbol", "session", "entry_idx", "exit_idx", "entry_time",
                                                "exit_time", "entry_price", "exit_price", "shares", "pnl",
                                                "pnl_pct", "exit_reason"]),
    "equity_curve_analysis": ("curve_summary", ["portfolio_id", "start_ts", "end_ts", "n_points",
                                                "total_return_pct", "max_drawdown_pct", "sharpe"]),
    "resample_equity": ("resample_equity", ["portfolio_id", "ts", "equity"]),
    "causal_strategy_trades": ("causal_strategy_trades", ["symbol", "session", "entry_idx", "exit_idx",
                                                          "entry_time", "exit_time", "entry_price",
                                                          "exit_price", "shares", "pnl", "pnl_pct",
                                                          "z_score", "exit_reason"]),
    "gross_exposure": ("gross_exposure", ["session", "step", "exposure", "n_open"]),
    "mark_to_market": ("mark_to_market", ["session", "step", "ts", "cash", "n_open", "equity"]),
    "position_marks": ("position_marks", ["trade_id", "bar_idx", "ts", "mark", "value"]),
    "compound_equity": ("compound_equity", ["session", "opening_equity", "n_trades", "net_pnl",
                                            "closing_equity"]),
    "parameter_sweep": ("parameter_sweep", ["z_entry", "stop_pct", "target_pct", "n_trades", "n_stops",
                                            "n_targets", "n_closes", "total_pnl", "win_rate"]),
    "strategy_equity_curve": ("strategy_equity_curve", ["ts", "equity"]),
    "bar_quality_report": ("bar_quality_report", ["symbol", "session", "raw_rows", "no_time", "out_of_hours",
                                                  "bars", "null_close", "bad_price", "high_below_low",
                                                  "repeated_ts"]),
    "trade_leverage": ("trade_leverage", ["trade_id", "portfolio_id", "entry_time", "equity_ts", "equity",
                                          "notional", "leverage", "over_cap"]),
    "profit_subtotals": ("profit_subtotals", ["level", "portfolio_id", "symbol", "month", "exit_reason",
                                              "n_trades", "closed", "total_pnl", "win_rate"]),
    "peak_positions": ("peak_positions", ["portfolio_id", "max_open", "max_open_ts", "max_capital",
                                          "max_capital_ts", "over_limit"]),
    "fill_quality": ("fill_quality", ["trade_id", "portfolio_id", "symbol", "market_volume", "participation",
                                      "vwap", "price_gap"]),
    "zscore_deciles": ("zscore_deciles", ["decile", "n_bars", "min_z", "max_z", "n_returns", "avg_return",
                                          "win_rate"]),
    "price_spikes": ("price_spikes", ["symbol", "session", "bar_idx", "ts", "open", "high", "low", "close",
                                      "median_close", "fills_trade"]),
    "redelivery_changes": ("redelivery_changes", ["path", "symbol", "session", "ts", "open", "high", "low",
                                                  "close", "volume", "delta", "change"]),
    # With its default of no confirmation bars, the confirmed signals are the entry signals.
    "confirm_bars": ("entry_signals", ["symbol", "session", "bar_idx", "z", "exec_price", "exec_ts",
                                       "reason"]),
}


def _body(name: str) -> str:
    path = _ROOT / TABLES[name][0]
    lines = [ln for ln in path.read_text().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in TABLES[name][1]:
        _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


# Queries that run an intermediate table's SQL on a restricted input: the named
# table is replaced by the given file, which reads the original as ``all_<name>``.
RESTRICTED: dict[str, tuple[str, list[str], dict[str, str]]] = {
    "period_backtest": ("strategy_trades", ["symbol", "session", "entry_time", "exit_time", "entry_price",
                                            "exit_price", "shares", "pnl", "exit_reason"],
                        {"clean_bars": "operators/period_bars.sql"}),
}


def _file_body(rel: str) -> str:
    lines = [ln for ln in (_ROOT / rel).read_text().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def table_sql(name: str, columns: list[str] | None = None, swap: dict[str, str] | None = None) -> str:
    """Standalone SQL of an intermediate table, with ``swap`` replacing some inputs."""
    swap = swap or {}
    parts = []
    for n in _order(name, []):
        if n in swap:
            parts.append(f"all_{n} AS (\n{_body(n)}\n)")
            parts.append(f"{n} AS (\n{_file_body(swap[n])}\n)")
        else:
            parts.append(f"{n} AS (\n{_body(n)}\n)")
    cols = ", ".join(columns) if columns else "*"
    return "WITH " + ",\n".join(parts) + f"\nSELECT {cols} FROM {name}"


def query_sql(query: str) -> str:
    """Standalone SQL of a registered query."""
    if query in RESTRICTED:
        name, cols, swap = RESTRICTED[query]
        return table_sql(name, cols, swap)
    name, cols = QUERIES[query]
    return table_sql(name, cols)


def query_columns(query: str) -> list[str]:
    return RESTRICTED[query][1] if query in RESTRICTED else QUERIES[query][1]


def all_queries() -> dict[str, str]:
    return {q: query_sql(q) for q in [*QUERIES, *RESTRICTED]}
