"""Trades of the strategy: first signal per symbol-session, then an exit.

A symbol is entered at most once a session, at the open of the bar after its
first signal, and every position is closed by the session's end.  That makes
the trade search a per-(symbol, session) computation: one window pass spreads
the entry over the session's bars, and one aggregation on the same key finds
the exit.  Neither step shuffles again once the bars are partitioned by
(symbol, session).

Exits, searched on the bars after the fill bar up to ``max_len - skip_last - 1``:

* ``stop`` / ``target`` -- the first valid open whose return from the entry
  reaches ``-stop_pct`` / ``+target_pct``; filled at that open, not at the
  barrier (highs and lows are ignored);
* optional ``revert`` -- the z-score is back at or above zero; filled at the
  next bar's open;
* optional ``time`` -- the holding time reached ``hold_bars`` bars;
* ``close`` -- otherwise the session's last valid close, stamped 16:00.

At the same fill bar, stop and target come before the optional exits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revertex.functions.columns import at_time_of_day, dbl, is_valid_price

TRADE_COLUMNS = [
    "symbol", "session", "entry_idx", "exit_idx", "entry_time", "exit_time",
    "entry_price", "exit_price", "shares", "pnl", "pnl_pct", "z_score", "exit_reason",
]


def _candidate(fill_idx: Column, priority: int, price: Column, ts: Column, kind) -> Column:
    """An exit candidate; ``min`` over candidates picks the earliest fill bar, then priority."""
    kind = kind if isinstance(kind, Column) else F.lit(kind)
    return F.struct(
        fill_idx.alias("idx"), F.lit(priority).alias("prio"),
        price.alias("price"), ts.alias("ts"), kind.alias("kind"),
    )


def trades_from_frame(
    frame: DataFrame,
    stop_pct: Column | float = 0.022,
    target_pct: Column | float = 0.10,
    side: int = 1,
    revert_exit: bool = False,
    hold_bars: int | None = None,
    skip_last: int = 5,
    fixed_notional: float = 50_000.0,
    keys: list[str] | None = None,
) -> DataFrame:
    """Trades from a ``signal_frame``; one row per key with a signal.

    ``keys`` defaults to (symbol, session); extra leading keys let one plan
    hold several parameter sets.
    """
    keys = keys or ["symbol", "session"]
    stop = stop_pct if isinstance(stop_pct, Column) else dbl(stop_pct)
    target = target_pct if isinstance(target_pct, Column) else dbl(target_pct)
    whole = Window.partitionBy(*keys)
    sig = F.when(F.col("reason") == "signal", F.col("bar_idx"))
    entered = (
        frame.withColumn("_s", F.min(sig).over(whole))
        .withColumn("entry_price", F.min_by("exec_price", sig).over(whole))
        .withColumn("entry_time", F.min_by("exec_ts", sig).over(whole))
        .withColumn("z_score", F.min_by("z", sig).over(whole))
        .where(F.col("_s").isNotNull())
        .withColumn("entry_idx", (F.col("_s") + 1).cast("int"))
    )

    last_fill = F.col("max_len") - (skip_last + 1)
    o, ep, idx = F.col("open"), F.col("entry_price"), F.col("bar_idx")
    move = (o / ep - 1) if side > 0 else ((ep - o) / ep)
    in_search = (idx > F.col("entry_idx")) & (idx <= last_fill) & is_valid_price(o)
    stopped, reached = move <= -stop, move >= target
    barrier = F.when(
        in_search & (stopped | reached),
        _candidate(idx, 0, o, F.col("ts"), F.when(stopped, "stop").otherwise("target")),
    )
    candidates = [barrier]
    if revert_exit:
        fill = idx + 1
        candidates.append(F.when(
            (idx >= F.col("entry_idx")) & F.coalesce(F.col("z") >= 0, F.lit(False))
            & (fill <= last_fill) & is_valid_price("exec_price"),
            _candidate(fill, 1, F.col("exec_price"), F.col("exec_ts"), "revert"),
        ))
    if hold_bars is not None:
        candidates.append(F.when(
            (idx >= F.col("entry_idx") + hold_bars) & (idx <= last_fill) & is_valid_price(o),
            _candidate(idx, 1, o, F.col("ts"), "time"),
        ))
    first_hit = F.least(*candidates) if len(candidates) > 1 else candidates[0]
    last_close_idx = F.when(F.col("close").isNotNull(), idx)

    per_trade = entered.groupBy(*keys).agg(
        F.first("entry_idx").alias("entry_idx"),
        F.first("entry_time").alias("entry_time"),
        F.first("entry_price").alias("entry_price"),
        F.first("z_score").alias("z_score"),
        F.first("max_len").alias("max_len"),
        F.min(first_hit).alias("_hit"),
        F.max_by("close", last_close_idx).alias("_last_close"),
    )
    hit = F.col("_hit")
    exit_price = F.coalesce(hit["price"], F.col("_last_close"))
    shares = F.floor(dbl(fixed_notional) / F.col("entry_price")).cast("bigint")
    diff = (F.col("exit_price") - F.col("entry_price")) * side
    return (
        per_trade.select(
            *keys, "entry_idx",
            F.coalesce(hit["idx"], F.col("max_len") - skip_last).cast("int").alias("exit_idx"),
            "entry_time",
            F.coalesce(hit["ts"], at_time_of_day("session", 16)).alias("exit_time"),
            "entry_price",
            exit_price.alias("exit_price"),
            shares.alias("shares"),
            "z_score",
            F.coalesce(hit["kind"], F.lit("close")).alias("exit_reason"),
        )
        .withColumn("pnl", diff * F.col("shares"))
        .withColumn("pnl_pct", diff / F.col("entry_price"))
    )


def strategy_trades(frame: DataFrame, params, **exits) -> DataFrame:
    """Trades of a ``signal_frame`` under ``params``, in the trade-table column order."""
    return trades_from_frame(
        frame, params.stop_pct, params.target_pct,
        skip_last=params.skip_last, fixed_notional=params.fixed_notional, **exits,
    ).select(*TRADE_COLUMNS)


def grid_trades(frame: DataFrame, grid: list[tuple[float, float, float]], skip_last: int = 5,
                fixed_notional: float = 50_000.0) -> DataFrame:
    """Trades of every (z_entry, stop_pct, target_pct) of ``grid``, one row per grid row and trade.

    ``frame`` is a ``signal_frame`` whose entry threshold is the smallest of the grid;
    the other thresholds narrow its signals.  Bars are not copied per grid row: one
    window finds the entry of each distinct threshold, and one aggregation per
    (symbol, session) finds the first exit of each grid row.
    """
    whole = Window.partitionBy("symbol", "session")
    o, idx = F.col("open"), F.col("bar_idx")
    entry = {z: f"_entry_{i}" for i, z in enumerate(sorted({z for z, _, _ in grid}))}
    entered = frame.select("*", *[
        F.min(F.when((F.col("reason") == "signal") & (F.col("z") <= dbl(-z)),
                     F.struct((idx + 1).alias("idx"), F.col("exec_price").alias("price")))).over(whole).alias(name)
        for z, name in entry.items()
    ]).where(F.col(next(iter(entry.values()))).isNotNull())

    def first_exit(z: float, stop_pct: float, target_pct: float) -> Column:
        e = F.col(entry[z])
        move = o / e["price"] - 1
        stopped, reached = move <= dbl(-stop_pct), move >= dbl(target_pct)
        in_search = (idx > e["idx"]) & (idx <= F.col("max_len") - (skip_last + 1)) & is_valid_price(o)
        return F.min(F.when(in_search & (stopped | reached), F.struct(
            idx.alias("idx"), o.alias("price"), F.when(stopped, "stop").otherwise("target").alias("kind"))))

    per_session = entered.groupBy("symbol", "session").agg(
        F.max_by("close", F.when(F.col("close").isNotNull(), idx)).alias("_last_close"),
        *[F.first(name).alias(name) for name in entry.values()],
        *[first_exit(*row).alias(f"_exit_{i}") for i, row in enumerate(grid)],
    )
    rows = F.array(*[
        F.struct(dbl(z).alias("z_entry"), dbl(stop).alias("stop_pct"), dbl(target).alias("target_pct"),
                 F.col(entry[z])["price"].alias("entry_price"),
                 F.coalesce(F.col(f"_exit_{i}")["price"], F.col("_last_close")).alias("exit_price"),
                 F.coalesce(F.col(f"_exit_{i}")["kind"], F.lit("close")).alias("exit_reason"))
        for i, (z, stop, target) in enumerate(grid)
    ])
    shares = F.floor(dbl(fixed_notional) / F.col("entry_price")).cast("bigint")
    return (
        per_session.select("symbol", "session", F.explode(rows).alias("_t")).select("symbol", "session", "_t.*")
        .where(F.col("entry_price").isNotNull())
        .withColumn("pnl", (F.col("exit_price") - F.col("entry_price")) * shares)
    )
