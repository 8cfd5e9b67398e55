"""Strategy parameters.

The defaults are the strategy's own constants: a 15-bar z-score, entry at
z <= -0.65, a 2.2% stop and a 10% target, 0.02% fee plus 0.05% slippage per
side, and volatility-based sizing capped at 5% of equity.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class StrategyParams:
    # Rolling windows, counted in rows (bars or sessions).
    lookback: int = 15
    volume_window: int = 15
    atr_window: int = 14
    trend_window: int = 5
    # Entry gates.
    z_entry: float = 0.65
    volume_factor: float = 0.35
    confirm_bars: int = 0
    # Barrier exits, as fractions of the entry price.
    stop_pct: float = 0.022
    target_pct: float = 0.10
    # Signal bars run from skip_first to max_len - skip_last - 2; sessions whose
    # longest series has min_session_bars bars or fewer are not traded.
    skip_first: int = 3
    skip_last: int = 5
    min_session_bars: int = 9
    # Floors applied to rolling deviation, relative volatility and ATR.
    std_floor: float = 1e-4
    vol_floor: float = 1e-4
    atr_floor: float = 1e-4
    # Fixed notional used when trades are sized without capital rules.
    fixed_notional: float = 50_000.0
    # Capital, sizing and admission rules.
    capital: float = 1_000_000.0
    risk_per_trade: float = 0.035
    max_position_fraction: float = 0.05
    max_gross_exposure: float = 2.2
    max_cash_fraction: float = 0.75
    max_open_positions: int = 14
    low_cash_fraction: float = 0.01
    # Costs per side.
    fee_pct: float = 0.0002
    slippage_pct: float = 0.0005
    # Performance scaling.
    trading_days: int = 252
    minutes_per_day: int = 390

    @property
    def cost_pct(self) -> float:
        return self.fee_pct + self.slippage_pct

    def with_(self, **changes) -> "StrategyParams":
        return replace(self, **changes)


DEFAULT = StrategyParams()

# Named run periods of 2024 (first and last session, inclusive).
RUN_PERIODS = {
    "JAN": ("2024-01-02", "2024-01-31"),
    "FEB": ("2024-02-01", "2024-02-29"),
    "JAN_FEB": ("2024-01-02", "2024-02-29"),
    "JAN_JUN": ("2024-01-02", "2024-06-28"),
    "JUL_SEP": ("2024-07-01", "2024-09-30"),
    "OCT_DEC": ("2024-10-01", "2024-12-31"),
    "FULL": ("2024-01-02", "2024-12-31"),
}


def run_period(name: str) -> tuple[str, str]:
    """First and last session of a named run; an unknown name means the full year."""
    return RUN_PERIODS.get(name.upper(), RUN_PERIODS["FULL"])
