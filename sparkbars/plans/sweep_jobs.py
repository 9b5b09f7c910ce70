"""Parameter sweeps: every strategy configuration on every series, and the
selections and rankings built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars import SERIES_KEYS
from sparkbars.functions.columns import INTERVAL_MS, running, series_window
from sparkbars.operators import backtest as bt
from sparkbars.operators import brackets as br
from sparkbars.operators import sweep as sw
from sparkbars.operators.indicators import add_atr
from sparkbars.operators.ranking import global_rank
from sparkbars.operators.resample import resample_bars
from sparkbars.operators.selection import BLOCKS, standings
from sparkbars.plans.common import money, ratio, table, tradable_bars, work_dir
from sparkbars.sources.klines import bars_from_klines

K = list(SERIES_KEYS)
CONFIG_COLS = ["config_id", "strategy", "fast", "slow"]
STATS = ["initial_equity", "final_equity", "total_return", "max_drawdown", "sharpe_approx", "num_trades"]


def grid(spark: SparkSession, base_dir: str) -> list[sw.Config]:
    return sw.read_grid(table(spark, base_dir, "strategy_grid"))


def sweep_results(spark: SparkSession, base_dir: str, bars: DataFrame | None = None, keys=K) -> DataFrame:
    """Unrounded statistics per series and configuration, with its parameters: rank these, then round."""
    configs = grid(spark, base_dir)
    src = tradable_bars(spark, base_dir) if bars is None else bars
    params = F.broadcast(sw.config_frame(spark, configs))
    return sw.sweep_stats(src, configs, keys=keys).join(params, "config_id").select(*keys, *CONFIG_COLS, *STATS)


def reported(results: DataFrame) -> DataFrame:
    """The statistics among the columns at report precision."""
    rounded = {c: money(c) if c.endswith("equity") else ratio(c) for c in STATS[:-1] if c in results.columns}
    return results.withColumns(rounded)


def parameter_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six statistics of all configurations on every series."""
    return reported(sweep_results(spark, base_dir))


def best_by_sharpe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series, the configuration with the highest Sharpe-like ratio (ties: lowest id)."""
    best = sw.pick_best(sweep_results(spark, base_dir), "sharpe_approx")
    return reported(best.select(*K, *CONFIG_COLS, "sharpe_approx", "total_return"))


def best_by_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series, the configuration with the highest total return (ties: lowest id)."""
    best = sw.pick_best(sweep_results(spark, base_dir), "total_return")
    return reported(best.select(*K, *CONFIG_COLS, "total_return", "sharpe_approx"))


def strategy_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """All configuration results per series with their Sharpe and return ranks."""
    return reported(sw.add_ranks(sweep_results(spark, base_dir)))


def symbol_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series ranked by the Sharpe ratio of their best configuration."""
    best = sw.pick_best(sweep_results(spark, base_dir), "sharpe_approx")
    # Ranking reads its input several times; from here on that is one row per series, not the sweep.
    path = work_dir(spark, "best_configurations")
    best.select(*K, "config_id", "strategy", "sharpe_approx", "total_return").write.parquet(path)
    best = spark.read.parquet(path)
    ranked = global_rank(best, [F.col("sharpe_approx").desc(), F.col("symbol").asc(), F.col("interval").asc()],
                         "sharpe_approx", descending=True)
    return reported(ranked.withColumnRenamed("_rank", "rank"))


def config_win_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each configuration wins on Sharpe across series, and its mean rank.

    Every grid row is listed, including rows that cannot be evaluated (with 0 series).
    """
    board = strategy_leaderboard(spark, base_dir)
    counts = board.groupBy("config_id").agg(
        F.count("*").alias("series"),
        F.count_if(F.col("sharpe_rank") == 1).alias("wins"),
        F.avg("sharpe_rank").alias("mean_sharpe_rank"),
    )
    grid_rows = table(spark, base_dir, "strategy_grid").select(
        F.col("config_id").cast("int"), F.lower(F.trim("strategy")).alias("strategy"),
        F.col("fast").cast("int"), F.col("slow").cast("int"),
    )
    return F.broadcast(grid_rows).join(counts, "config_id", "left").select(
        *CONFIG_COLS,
        F.coalesce(F.col("series"), F.lit(0)).cast("long").alias("series"),
        F.coalesce(F.col("wins"), F.lit(0)).cast("long").alias("wins"),
        "mean_sharpe_rank",
    )


def auto_strategy_signals(spark: SparkSession, base_dir: str, winners_table: str | None = None) -> DataFrame:
    """Each series' Sharpe-winning configuration and its flags on every bar.

    `winners_table` is a table recorded by :func:`select_best_strategy`; without it the
    whole sweep runs first.
    """
    configs = grid(spark, base_dir)
    bars = tradable_bars(spark, base_dir)
    winners = spark.read.parquet(winners_table) if winners_table else best_by_sharpe(spark, base_dir)
    winners = winners.select(*K, "config_id")
    sig = sw.chosen_signals(bars, configs, winners)
    params = F.broadcast(sw.config_frame(spark, configs))
    return sig.join(params, "config_id").select(
        *K, "open_time", *CONFIG_COLS, "signal_long", "signal_exit", "next_open"
    )


def sweep_trade_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every closed trade of every configuration on every series."""
    t = sw.sweep_trades(tradable_bars(spark, base_dir), grid(spark, base_dir))
    return t.select(
        *K,
        "config_id",
        "entry_time",
        "exit_time",
        "entry_price",
        "exit_price",
        money("pnl").alias("pnl"),
        ratio("ret").alias("ret"),
        money("profit").alias("profit"),
    )


def sweep_equity_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equity on every bar but the last, for every configuration on every series."""
    curve = sw.sweep_curves(tradable_bars(spark, base_dir), grid(spark, base_dir))
    return curve.select(*K, "config_id", "open_time", money("equity").alias("equity"))


def selection_overfit_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series, whether the Sharpe winner of half of the history also does well in the other half."""
    return standings(sw.sweep_blocks(tradable_bars(spark, base_dir), grid(spark, base_dir), BLOCKS))


AS_OF = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)


def select_best_strategy(
    spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF, days: int = 365, winners_table: str | None = None
) -> DataFrame:
    """Per series, the Sharpe winner over the lookback window and the best-return configuration.

    The winners are recorded as the Parquet table `winners_table` (default: a new
    one under ``spark.checkpoint.dir``), which :func:`auto_strategy_signals` adopts
    without rerunning the sweep.
    """
    end = F.lit(as_of).cast("timestamp")
    bars = tradable_bars(spark, base_dir).filter(
        F.col("open_time").between(end - F.make_dt_interval(F.lit(days)), end)
    )
    return record_winners(spark, base_dir, bars, winners_table or work_dir(spark, "selected_strategies"))


def record_winners(spark: SparkSession, base_dir: str, bars: DataFrame, path: str) -> DataFrame:
    """Score all configurations on `bars` and write each series' winners, with their parameters, to the new table `path`."""
    swept = work_dir(spark, "swept_configurations")  # both picks read it: the sweep runs once
    sweep_results(spark, base_dir, bars).write.parquet(swept)
    report = spark.read.parquet(swept)
    by_sharpe = sw.pick_best(report, "sharpe_approx").select(*K, *CONFIG_COLS, "sharpe_approx")
    by_return = sw.pick_best(report, "total_return").select(
        *K, F.col("config_id").alias("return_config_id"), "total_return"
    )
    reported(by_sharpe.join(by_return, K)).write.parquet(path)
    return spark.read.parquet(path)


TRADED_FROM = dt.datetime(2025, 6, 23, tzinfo=dt.timezone.utc)


def trade_recorded_winner(
    spark: SparkSession, base_dir: str, since: dt.datetime = TRADED_FROM, days: int = 365, winners_table: str | None = None
) -> DataFrame:
    """Buys and sells of each series' winner over the `days` before `since`, traded on the bars from then on.

    The winners are recorded once in the new table `winners_table` (default: one under
    ``spark.checkpoint.dir``). A later run trades from that table with :func:`recorded_winner_events`.
    """
    start = F.lit(since).cast("timestamp")
    times = F.col("open_time")
    bars = tradable_bars(spark, base_dir).filter((times >= start - F.make_dt_interval(F.lit(days))) & (times < start))
    path = winners_table or work_dir(spark, "recorded_winners")
    record_winners(spark, base_dir, bars, path)
    return recorded_winner_events(spark, base_dir, path, since)


def recorded_winner_events(spark: SparkSession, base_dir: str, winners_table: str, since: dt.datetime) -> DataFrame:
    """One row per buy and sell from `since` on, following the configurations recorded in `winners_table`.

    A position of 100 in money is opened at the close with a stop one ATR below and a target two
    above, and closed on the exit signal, the stop or the target. Signals and ATRs know the whole
    history of a series. No order is sent.
    """
    bars = add_atr(tradable_bars(spark, base_dir))
    winners = spark.read.parquet(winners_table).select(*K, "config_id")
    signals = sw.chosen_signals(bars, grid(spark, base_dir), winners, also=["atr_14"])
    rows = signals.filter(F.col("open_time") >= F.lit(since).cast("timestamp"))
    rows = rows.withColumn("signal_long", F.col("signal_long") & (F.col("close") > 0))
    trades = br.bracket_trades(rows, keys=[*K, "config_id"], still_open=True)
    nothing = F.lit(None).cast("string")
    events = F.array(
        F.struct(F.col("entry_time").alias("open_time"), F.lit("BUY").alias("event"), F.col("entry_price").alias("price"), nothing.alias("reason")),
        F.struct(F.col("exit_time").alias("open_time"), F.lit("SELL").alias("event"), F.col("exit_price").alias("price"), F.col("exit_reason").alias("reason")),
    )
    listed = trades.withColumn("_event", F.explode(events)).filter("_event.open_time IS NOT NULL")
    return listed.select(*K, "_event.open_time", "config_id", "_event.event", "_event.price", "qty", "stop_loss", "take_profit", "_event.reason")


# Coarser timeframes built from 1-minute bars, with their lengths in milliseconds.
TIMEFRAMES = ("5m", "15m", "1h", "4h", "1d")


def multi_timeframe_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resample 1-minute series to coarser timeframes and find the Sharpe winner at each."""
    configs = grid(spark, base_dir)
    minute = tradable_bars_of_interval(spark, base_dir, "1m")
    frames = [minute.withColumn("timeframe", F.lit("1m")).select("symbol", "timeframe", *BAR_VALUES)]
    all_minute = load_interval_bars(spark, base_dir, "1m")
    for tf in TIMEFRAMES:
        r = resample_bars(all_minute, INTERVAL_MS[tf], ["symbol"]).withColumn("timeframe", F.lit(tf))
        frames.append(r.filter(F.col("close").isNotNull()).select("symbol", "timeframe", *BAR_VALUES))
    bars = frames[0]
    for f in frames[1:]:
        bars = bars.unionByName(f)
    keys = ["symbol", "timeframe"]
    counts = bars.groupBy(*keys).agg(F.count("*").alias("bars"))
    best = reported(sw.pick_best(sw.sweep_stats(bars, configs, keys=keys), "sharpe_approx", keys=keys))
    params = F.broadcast(sw.config_frame(spark, configs))
    return best.join(params, "config_id").join(counts, keys).select(
        *keys, "bars", *CONFIG_COLS, "sharpe_approx", "total_return"
    )


BAR_VALUES = ["open_time", "open", "high", "low", "close", "volume"]


def load_interval_bars(spark: SparkSession, base_dir: str, interval: str) -> DataFrame:
    """Deduplicated bars of one interval (NULL closes kept)."""
    raw = table(spark, base_dir, "klines").filter(F.col("interval") == interval)
    return bars_from_klines(raw)


def tradable_bars_of_interval(spark: SparkSession, base_dir: str, interval: str) -> DataFrame:
    return load_interval_bars(spark, base_dir, interval).filter(F.col("close").isNotNull())


def walk_forward_selection(spark: SparkSession, base_dir: str, period_days: int = 30) -> DataFrame:
    """Pick the Sharpe winner of each trailing period and trade it in the next one."""
    return walk_forward(tradable_bars(spark, base_dir), grid(spark, base_dir), period_days)


def walk_forward(bars: DataFrame, configs: list[sw.Config], period_days: int = 30) -> DataFrame:
    """Score every configuration per period, and chain each winner's result in the period after.

    Periods are consecutive `period_days` blocks from the Unix epoch (UTC). Indicators
    and signals run on across periods; the accounting starts anew, flat, in each one. The
    winner of period p is scored out of sample on period p + 1, and those returns are
    chained per series into a compounded equity that switches strategies over time.
    """
    period_ms = period_days * 86_400_000
    keys = [*K, "period_id"]
    stats = sw.sweep_stats(bars, configs, period=F.floor(F.unix_millis("open_time") / F.lit(period_ms)).cast("long"))
    winners = sw.pick_best(stats, "sharpe_approx", keys=keys).select(
        *K,
        (F.col("period_id") + 1).alias("period_id"),
        "config_id",
        F.col("sharpe_approx").alias("in_sample_sharpe"),
    )
    oos = stats.select(*keys, "config_id", "total_return", "sharpe_approx", "num_trades")
    traded = winners.join(oos, [*keys, "config_id"])
    w = series_window(K, "period_id")
    chained = traded.withColumn("equity", bt.DEFAULT_EQUITY * F.product(1.0 + F.col("total_return")).over(running(w)))
    params = F.broadcast(sw.config_frame(bars.sparkSession, configs))
    return chained.join(params, "config_id").select(
        *K,
        F.timestamp_millis(F.col("period_id") * F.lit(period_ms)).alias("period_start"),
        *CONFIG_COLS,
        ratio("in_sample_sharpe").alias("in_sample_sharpe"),
        ratio("total_return").alias("period_return"),
        ratio("sharpe_approx").alias("period_sharpe"),
        F.col("num_trades").cast("long").alias("period_trades"),
        money("equity").alias("equity"),
    )
