"""Capital rules, cash and equity of the strategy, expressed as table operators.

The strategy holds at most one position per symbol and session and is flat
at every session's end, so everything that couples trades (exposure, cash,
admission order) couples them only within a session.  Each rule is therefore
a window partitioned by session and ordered by fill bar, then universe rank;
a session holds at most one entry per symbol, so no partition grows with the
number of sessions.  What couples sessions is a single running balance,
computed over a table of one row per session.

Bars line up by row number: step ``b`` of a session looks at bar ``b + 1`` of
every symbol (the fill bar of a decision taken on bar ``b``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revertex.functions.columns import at_time_of_day, day_sequence, dbl, is_valid_price, is_weekday
from revertex.params import DEFAULT, StrategyParams
from revertex.session import cut_lineage

ORDER = ["entry_idx", "symbol_rank"]


def _session_order(*extra):
    return Window.partitionBy("session").orderBy(*ORDER, *extra)


def _earlier(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, -1)


def signal_bar_inputs(trades: DataFrame, indicators: DataFrame, columns: list[str]) -> DataFrame:
    """Each trade with ``columns`` of its signal bar (``entry_idx - 1``).

    The join is on the trade key, so it is co-partitioned with the bars by
    (symbol, session).
    """
    signal_bar = indicators.select("symbol", "session", (F.col("bar_idx") + 1).alias("entry_idx"), *columns)
    return trades.join(signal_bar, ["symbol", "session", "entry_idx"], "left")


def _share_of(fraction: float, equity: Column | float) -> Column:
    return dbl(fraction) * equity if isinstance(equity, Column) else dbl(fraction * equity)


# The three order rules add their columns and keep all others.  ``equity`` and ``cash``
# are numbers, or columns that hold one value per session.

def size_orders(orders: DataFrame, equity: Column | float, params: StrategyParams = DEFAULT) -> DataFrame:
    """Add ``risk``, ``shares`` and ``size_fail`` to orders that carry ``atr`` and ``volatility``."""
    risk = F.greatest(F.col("atr"), F.col("entry_price") * F.col("volatility"), dbl(params.std_floor))
    by_risk = F.floor(_share_of(params.risk_per_trade, equity) / F.col("risk"))
    by_cap = F.floor(_share_of(params.max_position_fraction, equity) / F.col("entry_price"))
    return (
        orders.withColumn("risk", risk)
        .withColumn("shares", F.least(by_risk, by_cap).cast("bigint"))
        .withColumn("size_fail", F.col("shares") == 0)
    )


def cap_orders(orders: DataFrame, equity: Column | float, params: StrategyParams = DEFAULT) -> DataFrame:
    """Trim ranked, sized orders to the ``room`` the session's earlier requests leave."""
    requested = F.col("shares") * F.col("entry_price")
    used = F.coalesce(F.sum(requested).over(_earlier(_session_order())), dbl(0.0))
    final = F.least(F.col("shares"), F.floor(F.col("room") / F.col("entry_price"))).cast("bigint")
    return (
        orders.where(~F.col("size_fail"))
        .withColumn("room", F.greatest(dbl(0.0), _share_of(params.max_gross_exposure, equity) - used))
        .withColumn("final_shares", final)
        .withColumn("size_fail", F.col("final_shares") == 0)
    )


def admit_orders(orders: DataFrame, cash: Column | float, params: StrategyParams = DEFAULT) -> DataFrame:
    """Give each trimmed order its ``cost``, the cash ``avail`` to it and its ``status``."""
    earlier = _earlier(_session_order())
    cost = F.col("final_shares") * F.col("entry_price") * dbl(1 + params.cost_pct)
    spent = F.coalesce(F.sum("cost").over(earlier), dbl(0.0))
    status = (
        F.when(F.col("cost") > F.col("avail"), "cash_fail")
        .when(F.col("cost") > dbl(params.max_cash_fraction) * F.col("avail"), "size_fail")
        .otherwise("admitted")
    )
    blocked = F.coalesce(F.max((F.col("_status") != "admitted").cast("int")).over(earlier), F.lit(0)) == 1
    return (
        orders.where(~F.col("size_fail"))
        .withColumn("cost", cost)
        .withColumn("avail", _share_of(1.0, cash) - spent)
        .withColumn("_status", status)
        .withColumn("status", F.when(blocked, "blocked").otherwise(F.col("_status")))
        .drop("_status")
    )


def position_sizing(trades: DataFrame, indicators: DataFrame, equity: float = 1_000_000.0,
                    params: StrategyParams = DEFAULT) -> DataFrame:
    """Volatility-based shares: risk budget over per-share risk, capped at a fraction of equity."""
    entries = trades.select("symbol", "session", "entry_idx", "entry_price")
    return size_orders(signal_bar_inputs(entries, indicators, ["atr", "volatility"]), equity, params).select(
        "symbol", "session", "entry_idx", "entry_price", "risk", "shares", "size_fail")


def exposure_cap(sized: DataFrame, ranks: DataFrame, equity: float = 1_000_000.0,
                 params: StrategyParams = DEFAULT) -> DataFrame:
    """Trim orders so requested gross notional stays within ``max_gross_exposure`` times equity."""
    return cap_orders(sized.join(ranks, "symbol"), equity, params).select(
        "symbol", "session", "entry_idx", "symbol_rank", "shares", "room", "final_shares",
        "size_fail", "entry_price")


def cash_admission(capped: DataFrame, cash: float = 1_000_000.0,
                   params: StrategyParams = DEFAULT) -> DataFrame:
    """Admit orders against cash in priority order; the first rejection blocks the rest."""
    return admit_orders(capped, cash, params).select(
        "symbol", "session", "entry_idx", "symbol_rank", "cost", "avail", "status",
        "final_shares", "entry_price")


def max_positions(trades: DataFrame, ranks: DataFrame, n: int = 14) -> DataFrame:
    """The first ``n`` entries of each session in time, then universe order, with their slot."""
    w = _session_order()
    return (
        trades.join(ranks, "symbol")
        .withColumn("slot", F.row_number().over(w))
        .where(F.col("slot") <= n)
        .select("symbol", "session", "entry_idx", "symbol_rank", "slot", "entry_price",
                "exit_price", "pnl")
    )


def trade_legs(trades: DataFrame, ranks: DataFrame, params: StrategyParams = DEFAULT) -> DataFrame:
    """Two cash legs per trade: the buy at its fill bar and the sale at its exit bar."""
    c = params.cost_pct
    return trades.join(ranks, "symbol").select(
        "symbol", "session", "symbol_rank",
        F.explode(F.array(
            F.struct(F.lit("buy").alias("leg"), F.col("entry_idx").alias("bar_idx"),
                     F.lit(1).alias("leg_order"),
                     (-(F.col("shares") * F.col("entry_price") * dbl(1 + c))).alias("amount")),
            F.struct(F.lit("sell").alias("leg"), F.col("exit_idx").alias("bar_idx"),
                     F.lit(0).alias("leg_order"),
                     (F.col("shares") * F.col("exit_price") * dbl(1 - c)).alias("amount")),
        )).alias("l"),
    ).select("symbol", "session", "symbol_rank", "l.*")


def opening_balances(legs: DataFrame, capital: float, sessions: DataFrame | None = None) -> DataFrame:
    """Opening balance per session: capital plus every amount of earlier sessions.

    ``sessions`` adds sessions without legs.  One row per session, so the
    running sum over sessions is a small table.
    """
    per = legs.groupBy("session").agg(F.sum("amount").alias("_net"))
    if sessions is not None:
        per = (sessions.select("session").distinct().join(per, "session", "full")
               .select("session", F.coalesce("_net", dbl(0.0)).alias("_net")))
    before = Window.orderBy("session").rowsBetween(Window.unboundedPreceding, -1)
    return per.select(
        "session", "_net",
        (dbl(capital) + F.coalesce(F.sum("_net").over(before), dbl(0.0))).alias("opening"),
    )


def cash_ledger(trades: DataFrame, ranks: DataFrame, capital: float = 1_000_000.0,
                params: StrategyParams = DEFAULT) -> DataFrame:
    """Running cash through every buy and sale; flags balances under the low-cash line."""
    legs = trade_legs(trades, ranks, params)
    opening = F.broadcast(opening_balances(legs, capital).select("session", "opening"))
    w = Window.partitionBy("session").orderBy("bar_idx", "leg_order", "symbol_rank").rowsBetween(
        Window.unboundedPreceding, 0)
    return (
        legs.join(opening, "session")
        .withColumn("balance", F.col("opening") + F.sum("amount").over(w))
        .select("symbol", "session", "leg", F.col("bar_idx").cast("int").alias("bar_idx"), "amount",
                "balance", (F.col("balance") < dbl(params.low_cash_fraction * capital)).alias("low_cash"))
    )


def session_steps(lengths: DataFrame, params: StrategyParams = DEFAULT) -> DataFrame:
    """Steps of each traded session: bar_idx ``skip_first`` to ``max_len - skip_last - 2``."""
    return lengths.where(F.col("max_len") > params.min_session_bars).select(
        "session", "max_len",
        F.explode(F.sequence(F.lit(params.skip_first), F.col("max_len") - (params.skip_last + 2)))
        .alias("step"),
    )


def _spans(trades: DataFrame, lengths: DataFrame, first, last, params: StrategyParams) -> DataFrame:
    """Trades paired with the fill bars ``first..last`` they cover, within the step range."""
    return (
        trades.join(F.broadcast(lengths), "session")
        .select("symbol", "session", "shares", "entry_price", "max_len",
                F.explode(F.sequence(first, last)).alias("bar_idx"))
        .where(F.col("bar_idx").between(F.lit(params.skip_first + 1),
                                        F.col("max_len") - (params.skip_last + 1)))
    )


def _marked(spans: DataFrame, bars: DataFrame) -> DataFrame:
    opens = bars.select("symbol", "session", "bar_idx", "open")
    mark = F.when(is_valid_price("open"), F.col("open")).otherwise(F.col("entry_price"))
    return spans.join(opens, ["symbol", "session", "bar_idx"], "left").select(
        "session", (F.col("bar_idx") - 1).alias("step"), (F.col("shares") * mark).alias("value"),
    )


def gross_exposure(trades: DataFrame, bars: DataFrame, lengths: DataFrame,
                   params: StrategyParams = DEFAULT) -> DataFrame:
    """Gross exposure and open positions before each step's trades.

    A trade counts at step b when ``entry_idx < b + 1 <= exit_idx``; it is
    marked at the open of its bar ``b + 1``, or at its entry price when that
    open is missing or not positive.
    """
    spans = _spans(trades, lengths, F.col("entry_idx") + 1, F.col("exit_idx"), params)
    per = _marked(spans, bars).groupBy("session", "step").agg(
        F.sum("value").alias("exposure"), F.count(F.lit(1)).alias("n_open"))
    return session_steps(lengths, params).join(per, ["session", "step"], "left").select(
        "session", F.col("step").cast("int").alias("step"),
        F.coalesce("exposure", dbl(0.0)).alias("exposure"),
        F.coalesce("n_open", F.lit(0)).cast("bigint").alias("n_open"),
    )


def step_times(bars: DataFrame) -> DataFrame:
    """Time of each (session, bar_idx): the ts of the lowest-ranked symbol having that bar."""
    return bars.groupBy("session", "bar_idx").agg(F.min_by("ts", "symbol_rank").alias("ts"))


def mark_to_market(trades: DataFrame, bars: DataFrame, lengths: DataFrame, ranks: DataFrame,
                   capital: float = 1_000_000.0, params: StrategyParams = DEFAULT) -> DataFrame:
    """Equity after every step: cash plus open positions valued at the fill bar's open.

    ``bars`` are universe bars carrying ``symbol_rank``.  Cash at step b is the
    balance after every leg with ``bar_idx <= b + 1``: legs and steps are laid
    on one per-session timeline and summed in order.
    """
    legs = trade_legs(trades, ranks, params)
    opening = F.broadcast(opening_balances(legs, capital, lengths).select("session", "opening"))
    steps = session_steps(lengths, params)
    timeline = legs.select("session", F.col("bar_idx").alias("pos"), F.lit(0).alias("kind"),
                           "leg_order", "symbol_rank", "amount", F.lit(None).cast("int").alias("step")
                           ).unionByName(
        steps.select("session", (F.col("step") + 1).alias("pos"), F.lit(1).alias("kind"),
                     F.lit(0).alias("leg_order"), F.lit(0).alias("symbol_rank"),
                     dbl(0.0).alias("amount"), "step")
    )
    w = Window.partitionBy("session").orderBy("pos", "kind", "leg_order", "symbol_rank").rowsBetween(
        Window.unboundedPreceding, 0)
    cash = (
        timeline.withColumn("_spent", F.sum("amount").over(w))
        .where(F.col("kind") == 1)
        .join(opening, "session", "left")
        .select("session", "step",
                (F.coalesce("opening", dbl(capital)) + F.col("_spent")).alias("cash"))
    )
    spans = _spans(trades, lengths, F.col("entry_idx"), F.col("exit_idx") - 1, params)
    held = _marked(spans, bars).groupBy("session", "step").agg(
        F.sum("value").alias("_held"), F.count(F.lit(1)).alias("n_open"))
    times = step_times(bars).select("session", (F.col("bar_idx") - 1).alias("step"), "ts")
    return (
        cash.join(held, ["session", "step"], "left")
        .join(times, ["session", "step"], "left")
        .select(
            "session", F.col("step").cast("int").alias("step"), "ts", "cash",
            F.coalesce("n_open", F.lit(0)).cast("bigint").alias("n_open"),
            (F.col("cash") + F.coalesce("_held", dbl(0.0))).alias("equity"),
        )
    )


def daily_closing_cash(legs: DataFrame, first, last, capital: float) -> DataFrame:
    """Balance after every leg up to each weekday of the span, carried over days without trades."""
    per = legs.groupBy("session").agg(F.sum("amount").alias("_net"))
    spark = legs.sparkSession
    days = spark.range(1).select(F.explode(day_sequence(first, last)).alias("session")).where(
        is_weekday("session"))
    upto = Window.orderBy("session").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(per, "session", "left").select(
        "session", (dbl(capital) + F.coalesce(F.sum("_net").over(upto), dbl(0.0))).alias("balance")
    )


def strategy_equity_points(mtm: DataFrame, legs: DataFrame, sessions: DataFrame,
                           capital: float = 1_000_000.0) -> DataFrame:
    """The strategy's equity points: a seed, the step marks and each weekday's 16:00 cash.

    The curve spans the weekdays from the first to the last of ``sessions``.

    ``seq`` and ``step`` order points that share a time: a step's time is the
    bar time of the lowest-ranked symbol having that bar, so two steps can
    land on the same minute; the later step is the later state of the run.
    """
    # dayofweek: Sunday 1, Saturday 7; a span that starts on a weekend starts on the Monday after.
    first, day = F.min("session"), F.dayofweek(F.min("session"))
    monday = F.date_add(first, F.when(day == 7, 2).when(day == 1, 1).otherwise(0))
    span = sessions.agg(monday.alias("a"), F.max("session").alias("b"))
    first, last = span.select("a").scalar(), span.select("b").scalar()
    spark = sessions.sparkSession
    seed = spark.range(1).select(first.cast("timestamp_ntz").alias("ts"), dbl(capital).alias("equity"),
                                 F.lit(0).alias("seq"), F.lit(0).alias("step"))
    marks = mtm.where(F.col("ts").isNotNull()).select("ts", "equity", F.lit(1).alias("seq"), "step")
    closes = daily_closing_cash(legs, first, last, capital).select(
        at_time_of_day("session", 16).alias("ts"), F.col("balance").alias("equity"), F.lit(2).alias("seq"),
        F.lit(0).alias("step"))
    return seed.unionByName(marks).unionByName(closes)


def carry_equity(trades: DataFrame, capital: float,
                 settle: Callable[[DataFrame, Column | float], DataFrame]) -> DataFrame:
    """Each session's opening and closing equity when it sizes on what earlier sessions left.

    ``settle(trades, equity)`` returns the trades made on that opening equity, with
    their ``net_pnl``.  Equity enters share counts through a floor, so the recurrence
    has no closed form.  Each pass settles all open sessions at once on assumed
    balances and chains their results.  A session is final when its balance was assumed
    rightly and all earlier ones are final, so a pass settles at least one more session.
    Results are nearly in proportion to the balance, so a few passes settle all.

    ``trades`` is read in every pass and should be a stored table.  The driver carries
    one row per session.
    """
    spark = trades.sparkSession
    sessions = [r["session"] for r in trades.select("session").distinct().orderBy("session").collect()]
    assumed = dict.fromkeys(sessions, float(capital))
    # Added up in one order, so that a session gives the same result in every pass.
    net = F.aggregate(F.array_sort(F.array_compact(F.collect_list("net_pnl"))), dbl(0.0), lambda total, x: total + x)
    rows, equity = [], float(capital)
    while assumed:
        balances = spark.createDataFrame(list(assumed.items()), "session date, opening_equity double")
        made = settle(trades.join(F.broadcast(balances), "session"), F.col("opening_equity"))
        totals = {r["session"]: r for r in made.groupBy("session").agg(F.count(F.lit(1)).alias("n"), net.alias("net")).collect()}
        known, opening, open_sessions = True, equity, {}
        for s, guess in assumed.items():
            n, result = (totals[s]["n"], totals[s]["net"]) if s in totals else (0, 0.0)
            known = known and opening == guess
            if known:
                rows.append((s, opening, n, result, opening + result))
                equity = opening + result
            else:
                open_sessions[s] = opening
                if guess and abs(opening - guess) > 0.001 * abs(guess):
                    result *= opening / guess
            opening += result
        assumed = open_sessions
    return spark.createDataFrame(
        rows, "session date, opening_equity double, n_trades bigint, net_pnl double, closing_equity double")


def compound_equity(trades: DataFrame, capital: float = 1_000_000.0,
                    params: StrategyParams = DEFAULT) -> DataFrame:
    """Session-by-session compounding: each trade takes a fixed fraction of its session's opening equity."""
    c = params.cost_pct
    unit_net = F.col("exit_price") * dbl(1 - c) - F.col("entry_price") * dbl(1 + c)

    def settle(day: DataFrame, equity: Column | float) -> DataFrame:
        shares = F.floor(_share_of(params.max_position_fraction, equity) / F.col("entry_price"))
        return day.withColumn("net_pnl", shares * F.col("unit_net"))

    return carry_equity(trades.select("session", "entry_price", unit_net.alias("unit_net")), capital, settle)


def compounded_orders(trades: DataFrame, indicators: DataFrame, ranks: DataFrame,
                      capital: float = 1_000_000.0, params: StrategyParams = DEFAULT) -> DataFrame:
    """Orders that pass sizing and the exposure cap on each session's opening balance, with their ``status``.

    A session's balance is ``capital`` plus the net result of all earlier sessions.
    Admitted orders have their final ``shares``, ``pnl`` before costs and ``net_pnl``
    after costs; all have the signal day's ``daily_sma``.  ``indicators`` is the gate
    frame the trades come from.
    """
    c = params.cost_pct
    inputs = signal_bar_inputs(
        trades.drop("shares", "pnl", "pnl_pct"),
        indicators.withColumnRenamed("trend_sma", "daily_sma"), ["atr", "volatility", "daily_sma"],
    ).join(ranks, "symbol")

    def settle(orders: DataFrame, equity: Column | float) -> DataFrame:
        capped = cap_orders(size_orders(orders, equity, params), equity, params)
        made = F.when(F.col("status") == "admitted", F.col("final_shares"))
        return (
            admit_orders(capped, equity, params).withColumn("shares", made)
            .withColumn("pnl", (F.col("exit_price") - F.col("entry_price")) * F.col("shares"))
            .withColumn("net_pnl", F.col("shares") * (F.col("exit_price") * dbl(1 - c)
                                                       - F.col("entry_price") * dbl(1 + c)))
        )

    inputs = cut_lineage(inputs)
    balances = carry_equity(inputs, capital, settle).select("session", "opening_equity")
    # One row per session, so the calendar bounds what is broadcast.
    return settle(inputs.join(F.broadcast(balances), "session"), F.col("opening_equity"))


def compounded_trades(trades: DataFrame, indicators: DataFrame, ranks: DataFrame,
                      capital: float = 1_000_000.0, params: StrategyParams = DEFAULT) -> DataFrame:
    """The admitted orders of ``compounded_orders``."""
    return compounded_orders(trades, indicators, ranks, capital, params).where(F.col("status") == "admitted")


def signal_funnel(signals: DataFrame, trades: DataFrame, bars: DataFrame, lengths: DataFrame,
                  params: StrategyParams = DEFAULT) -> DataFrame:
    """Diagnostic counters of the run, one row per counter.

    Gate failures count only before a symbol's entry that session;
    ``missing_data`` counts every step a symbol had no fill bar.
    """
    entry = trades.select("symbol", "session", (F.col("entry_idx") - 1).alias("_sig"))
    gated = signals.join(entry, ["symbol", "session"], "left")
    before_entry = F.col("_sig").isNull() | (F.col("bar_idx") < F.col("_sig"))

    def count_reason(r, only_before=True):
        cond = F.col("reason") == r
        return F.count_if(cond & before_entry if only_before else cond)

    gate_counts = gated.agg(
        count_reason("z_fail").alias("z_fail"),
        count_reason("vol_fail").alias("vol_fail"),
        count_reason("trend_fail").alias("trend_fail"),
        count_reason("confirm_fail").alias("confirm_fail"),
        count_reason("price_fail", only_before=False).alias("price_fail"),
        F.count_if(F.col("reason") != "missing_data").alias("_present"),
    )
    active = (
        bars.select("symbol", "session").distinct()
        .join(F.broadcast(lengths.where(F.col("max_len") > params.min_session_bars)), "session")
        .agg(F.sum(F.col("max_len") - (params.skip_first + params.skip_last + 1)).alias("_steps"))
    )
    exits = trades.agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("exit_reason").isin("stop", "target")).alias("intraday_exits"),
        F.count_if(F.col("exit_reason") == "close").alias("eod_closes"),
    )
    names = ["entries", "intraday_exits", "eod_closes", "z_fail", "vol_fail", "trend_fail",
             "confirm_fail", "size_fail", "cash_fail", "price_fail", "missing_data"]

    def as_rows(df, pairs):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("counter"), value.cast("bigint").alias("n"))
            for name, value in pairs
        ])).alias("c")).select("c.*")

    parts = [
        as_rows(exits, [(n, F.col(n)) for n in ("entries", "intraday_exits", "eod_closes")]),
        as_rows(gate_counts, [(n, F.col(n)) for n in
                              ("z_fail", "vol_fail", "trend_fail", "confirm_fail", "price_fail")]
                + [("missing_data", -F.col("_present")), ("size_fail", F.lit(0)),
                   ("cash_fail", F.lit(0))]),
        as_rows(active, [("missing_data", F.coalesce(F.col("_steps"), F.lit(0)))]),
    ]
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("counter"))
    return (
        parts[0].unionByName(parts[1]).unionByName(parts[2])
        .groupBy("counter").agg(F.sum("n").cast("bigint").alias("n"))
        .orderBy(order)
    )
