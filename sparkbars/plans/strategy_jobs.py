"""Backtest jobs: one strategy per series, its fills, curve, trades and measures.

A backtest walks the deduplicated bars without NULL closes; indicators, flags
and the next open are computed over those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars import SERIES_KEYS
from sparkbars.functions.columns import running, series_window
from sparkbars.operators import backtest as bt
from sparkbars.operators import signals as sg
from sparkbars.operators.daily_limit import limit_daily_loss
from sparkbars.operators.indicators import add_atr
from sparkbars.plans.common import money, ratio, report_stats, tradable_bars, work_dir

K = list(SERIES_KEYS)
SIG_INPUT = [*K, "open_time", "open", "high", "low", "close"]


def strategy_ledger(
    spark: SparkSession,
    base_dir: str,
    strategy: str = "sma",
    fast: int | None = 10,
    slow: int | None = 50,
    initial_equity: float = bt.DEFAULT_EQUITY,
    fee_rate: float = bt.DEFAULT_FEE,
) -> DataFrame:
    """Per-row ledger of one strategy on every series."""
    src = tradable_bars(spark, base_dir).select(*SIG_INPUT)
    # Windows of the SMA share their shuffle with the accounting; recursive averages run in blocks.
    make = sg.strategy_signals if sg.check_strategy(strategy) == "sma" else sg.signals_in_blocks
    sig = make(src, strategy, fast, slow)
    cols = [*K, "open_time", "close", "next_open", "signal_long", "signal_exit", "tradable_extra"]
    return bt.simulate_long_only(sig.select(*cols), initial_equity, fee_rate)


def evaluate_strategy_stats(spark: SparkSession, base_dir: str, strategy: str, fast=10, slow=50) -> DataFrame:
    ledger = strategy_ledger(spark, base_dir, strategy, fast, slow)
    return report_stats(bt.performance_summary(ledger), K)


def curve_report(ledger: DataFrame) -> DataFrame:
    return bt.equity_curve(ledger).select(*K, "open_time", money("equity").alias("equity"))


def trades_report(ledger: DataFrame) -> DataFrame:
    return bt.trade_ledger(ledger).select(
        *K,
        "entry_time",
        "exit_time",
        "entry_price",
        "exit_price",
        money("pnl").alias("pnl"),
        ratio("ret").alias("ret"),
        money("profit").alias("profit"),
    )


LEDGER_COLUMNS = [
    *K, "open_time", "walked", "sell", "equity", "entry_time", "entry_price", "exit_price", "pnl", "ret", "profit"
]


def full_report(ledger: DataFrame, name: str, folder: str | None) -> DataFrame:
    """Statistics per series; the equity curve and the closed trades are written beside them.

    They go to the tables ``curve`` and ``trades`` in `folder`, which must not hold them yet
    (default: a new folder under ``spark.checkpoint.dir``). All three come from one ledger,
    which is computed once and kept there as ``ledger``.
    """
    spark = ledger.sparkSession
    folder = folder or work_dir(spark, f"{name}_backtest")
    ledger = ledger.select(*LEDGER_COLUMNS)
    ledger.write.parquet(f"{folder}/ledger")
    ledger = spark.read.schema(ledger.schema).parquet(f"{folder}/ledger")
    curve_report(ledger).write.parquet(f"{folder}/curve")
    trades_report(ledger).write.parquet(f"{folder}/trades")
    return report_stats(bt.performance_summary(ledger), K)


def evaluate_sma(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Statistics, equity curve and trades of the SMA 10/50 crossover per series, after fees."""
    return full_report(strategy_ledger(spark, base_dir, "sma", 10, 50), "sma", folder)


def evaluate_ema(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Statistics, equity curve and trades of the EMA 10/50 crossover per series, after fees."""
    return full_report(strategy_ledger(spark, base_dir, "ema", 10, 50), "ema", folder)


def evaluate_alligator(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Statistics, equity curve and trades of the long-only Alligator strategy per series, after fees."""
    return full_report(strategy_ledger(spark, base_dir, "alligator", None, None), "alligator", folder)


FLAGGED = [*K, "open_time", "close", "next_open", "signal_long", "signal_exit"]


def breakout_strategy_evaluation(spark: SparkSession, base_dir: str, n: int = 20, folder: str | None = None) -> DataFrame:
    """Statistics, equity curve and trades of buying upward breakouts and selling on downward ones.

    The close breaks out of the range of the `n` bars before it.
    """
    flagged = sg.breakout_signals(tradable_bars(spark, base_dir).select(*SIG_INPUT), n)
    return full_report(bt.simulate_long_only(flagged.select(*FLAGGED)), "breakout", folder)


def indicator_strategy_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of three indicator strategies per series.

    ``rsi`` buys below 30 and sells above 70; ``bollinger`` buys below the lower band and sells
    above the upper one; ``vwap`` buys above the day's average price and sells below it.
    """
    src = tradable_bars(spark, base_dir).select(*SIG_INPUT, "volume")
    parts = []
    for name, make in (("rsi", sg.rsi_signals), ("bollinger", sg.bollinger_signals), ("vwap", sg.vwap_signals)):
        stats = report_stats(bt.performance_summary(bt.simulate_long_only(make(src).select(*FLAGGED))), K)
        parts.append(stats.withColumn("strategy", F.lit(name)))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(*K, "strategy", *[c for c in out.columns if c not in (*K, "strategy")])


def daily_limit_evaluation(spark: SparkSession, base_dir: str, limit: float = 0.03) -> DataFrame:
    """Statistics of each named strategy when nothing is bought for the rest of a day that lost `limit` of its equity.

    ``breached_days`` counts such days, ``blocked_entries`` the purchases that the rule prevented.
    """
    parts = []
    for name in sg.STRATEGIES:
        sig = sg.signals_in_blocks(tradable_bars(spark, base_dir).select(*SIG_INPUT), name)
        limited = limit_daily_loss(sig.select(*FLAGGED, "tradable_extra"), limit)
        ledger = bt.simulate_long_only(limited).withColumns(
            {"breached_days": F.col("open_time").eqNullSafe(F.col("breach_time")), "blocked_entries": F.col("blocked") & ~F.col("held")}
        )
        counts = ["breached_days", "blocked_entries"]
        stats = report_stats(bt.performance_summary(ledger, counted=counts), [*K, *counts])
        parts.append(stats.select(*K, F.lit(name).alias("strategy"), *[c for c in stats.columns if c not in (*K, *counts)], *counts))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def trade_excursions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best and worst price during each closed trade of the named strategies, and their distance from entry in ATRs."""
    parts = []
    for name in sg.STRATEGIES:
        sig = sg.signals_in_blocks(tradable_bars(spark, base_dir).select(*SIG_INPUT), name)
        ledger = bt.simulate_long_only(add_atr(sig.select(*FLAGGED, "high", "low", "tradable_extra")))
        parts.append(bt.trade_excursions(ledger, "high", "low", "atr_14").withColumn("strategy", F.lit(name)))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select(
        *K, "strategy", "entry_time", "exit_time", "entry_price", ratio("ret").alias("ret"), "held_bars", "best_price", "worst_price",
        "atr_14", F.col("best_distance").alias("best_atr"), F.col("worst_distance").alias("worst_atr"),
    )


def portfolio_equity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily growth and drawdown of equal stakes on all series, per named strategy."""
    curves = [
        bt.equity_curve(strategy_ledger(spark, base_dir, name)).withColumn("strategy", F.lit(name)) for name in sg.STRATEGIES
    ]
    daily = bt.pooled_growth(curves[0].unionByName(curves[1]).unionByName(curves[2]), ["strategy"])
    return daily.select("strategy", "day", *[ratio(c).alias(c) for c in ("growth", "ret", "drawdown")], "active_series")


def performance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of the SMA 20/50 crossover (the library's default periods)."""
    return evaluate_strategy_stats(spark, base_dir, "sma", 20, 50)


def evaluate_strategy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of each named strategy with default periods, one row per series and strategy."""
    parts = [
        evaluate_strategy_stats(spark, base_dir, name).withColumn("strategy", F.lit(name))
        for name in sg.STRATEGIES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*K, "strategy", *[c for c in out.columns if c not in (*K, "strategy")])


def _sma_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return strategy_ledger(spark, base_dir, "sma", 10, 50)


def equity_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """SMA 10/50 equity on every bar but the last."""
    return curve_report(_sma_ledger(spark, base_dir))


def fills_and_fees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every SMA 10/50 fill with side, price, quantity, fee and cash after it."""
    f = bt.fills(_sma_ledger(spark, base_dir))
    return f.select(
        *K,
        "open_time",
        "side",
        "price",
        "qty",
        money("fee").alias("fee"),
        money("cash_after").alias("cash_after"),
    )


def holding_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """SMA 10/50 buys, sells, holding state and trade number per walked bar."""
    return bt.holding_periods(_sma_ledger(spark, base_dir))


def trade_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed SMA 10/50 trades with fees."""
    return trades_report(_sma_ledger(spark, base_dir))


def _measured_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.add_curve_measures(bt.equity_curve(_sma_ledger(spark, base_dir)))


def period_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative change of SMA 10/50 equity per bar, 0 on the first."""
    m = _measured_curve(spark, base_dir)
    return m.select(*K, "open_time", money("equity").alias("equity"), "ret")


def drawdown_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """SMA 10/50 equity against its running peak."""
    m = _measured_curve(spark, base_dir)
    return m.select(
        *K,
        "open_time",
        money("equity").alias("equity"),
        money("running_max").alias("running_max"),
        "drawdown",
    )


def max_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deepest SMA 10/50 drawdown per series."""
    m = _measured_curve(spark, base_dir)
    return m.groupBy(*K).agg(ratio(F.min("drawdown")).alias("max_drawdown"))


def total_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last SMA 10/50 equity and its return over the initial 10,000."""
    curve = bt.equity_curve(_sma_ledger(spark, base_dir))
    last = curve.groupBy(*K).agg(F.max_by("equity", "open_time").alias("final_equity"))
    return last.select(
        *K,
        money("final_equity").alias("final_equity"),
        ratio(F.col("final_equity") / bt.DEFAULT_EQUITY - 1.0).alias("total_return"),
    )


def sharpe_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sharpe-like ratio of SMA 10/50 returns at 6,048 periods a year."""
    m = _measured_curve(spark, base_dir)
    agg = m.groupBy(*K).agg(F.avg("ret").alias("m"), F.stddev_pop("ret").alias("sd"))
    return agg.select(*K, ratio(bt.sharpe_expr(F.col("m"), F.col("sd"), bt.REPORT_PERIODS)).alias("sharpe_approx"))


def sharpe_ratio(spark: SparkSession, base_dir: str, rf: float = 0.0, periods: int = bt.HOURLY_PERIODS) -> DataFrame:
    """Sharpe ratio of SMA 10/50 returns with a risk-free rate, 8,760 periods a year."""
    curve = bt.equity_curve(_sma_ledger(spark, base_dir))
    s = bt.sharpe_ratio(curve, rf, periods)
    return s.select(*K, ratio("sharpe_ratio").alias("sharpe_ratio"))


def daily_drawdown_guard(spark: SparkSession, base_dir: str, limit: float = 0.03) -> DataFrame:
    """Per series and UTC day, the fall of SMA 10/50 equity below the day's opening equity."""
    curve = bt.equity_curve(_sma_ledger(spark, base_dir))
    d = bt.daily_drawdown(curve, limit)
    return d.select(
        *K,
        "day",
        money("day_open_equity").alias("day_open_equity"),
        ratio("day_drawdown").alias("day_drawdown"),
        "breached",
    )


def slippage_evaluation(spark: SparkSession, base_dir: str, slippage: float = 0.0005) -> DataFrame:
    """SMA 10/50 statistics when every fill slips by `slippage` of the price to the worse side.

    Reported next to the frictionless run, so the cost of slippage per series
    is visible.
    """
    src = tradable_bars(spark, base_dir).select(*SIG_INPUT)
    sig = sg.strategy_signals(src, "sma", 10, 50)
    cols = [*K, "open_time", "close", "next_open", "signal_long", "signal_exit", "tradable_extra"]
    slipped = report_stats(bt.performance_summary(bt.simulate_long_only(sig.select(*cols), slippage=slippage)), K)
    base = evaluate_sma(spark, base_dir).select(
        *K, F.col("total_return").alias("frictionless_return"), F.col("sharpe_approx").alias("frictionless_sharpe")
    )
    return slipped.withColumn("slippage", F.lit(float(slippage))).join(base, K)


def short_side_evaluation(spark: SparkSession, base_dir: str, fee_rate: float = bt.DEFAULT_FEE) -> DataFrame:
    """Long and short trades of the Alligator position state, each filled at the next open.

    A trade is a run of bars with the same non-zero position; it opens at the
    next open after the bar that entered and closes at the next open after the
    bar that left. A long returns ``exit*(1-f) / (entry*(1+f)) - 1``, a short
    ``(entry*(1-f) - exit*(1+f)) / entry``: it earns half when the price halves and loses
    all when it doubles. Trades without a price above 0 at both ends cannot be filled and
    are left out, as is a position still open at the end.
    """
    src = tradable_bars(spark, base_dir).select(*SIG_INPUT)
    w = series_window(K, "open_time")
    pos = sg.alligator_position(sg.signals_in_blocks(src, "alligator")).withColumn("next_open", F.lead("open").over(w))
    prev = F.coalesce(F.lag("position").over(w), F.lit(0))
    staged = pos.withColumn("_change", (F.col("position") != prev).cast("int"))
    staged = staged.withColumn("_run", F.sum("_change").over(running(w)))
    runs = staged.groupBy(*K, "_run").agg(
        F.first("position").alias("position"),
        F.min("open_time").alias("entry_time"),
        F.min_by("next_open", "open_time").alias("entry_price"),
    )
    wr = series_window(K, "_run")
    trades = runs.withColumns(
        {"exit_time": F.lead("entry_time").over(wr), "exit_price": F.lead("entry_price").over(wr)}
    ).filter("position <> 0 AND exit_time IS NOT NULL AND entry_price > 0 AND exit_price > 0")
    f = float(fee_rate)
    ret = F.when(
        F.col("position") > 0, F.col("exit_price") * (1 - f) / (F.col("entry_price") * (1 + f)) - 1.0
    ).otherwise((F.col("entry_price") * (1 - f) - F.col("exit_price") * (1 + f)) / F.col("entry_price"))
    return trades.select(
        *K,
        F.when(F.col("position") > 0, F.lit("LONG")).otherwise(F.lit("SHORT")).alias("side"),
        "entry_time",
        "exit_time",
        "entry_price",
        "exit_price",
        ratio(ret).alias("ret"),
    )
