"""Position sizing, stop/target levels, bracket trades and live exit checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars import SERIES_KEYS
from sparkbars.functions.columns import INTERVAL_MS, interval_ms, series_window
from sparkbars.operators import brackets as br
from sparkbars.operators import indicators as ind
from sparkbars.operators import signals as sg
from sparkbars.plans.common import bars, table
from sparkbars.sources.snapshots import closed_bars

K = list(SERIES_KEYS)

# Settings of the SMA/ATR bracket strategy: periods, ATR length, size and level multiples.
FAST, SLOW, ATR_N = 20, 50, 14
EQUITY, RISK_PER_TRADE = 10_000.0, 0.01
STOP_MULT, TARGET_MULT = 1.0, 2.0


def _signals_with_atr(df: DataFrame, keys=K, order: str = "open_time") -> DataFrame:
    return ind.add_atr(sg.sma_cross(df, FAST, SLOW, keys=keys, order=order), ATR_N, keys=keys, order=order)


def bracket_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, stop and target at every SMA 20/50 entry signal, from ATR 14."""
    src = bars(spark, base_dir).select(*K, "open_time", "open", "high", "low", "close")
    sig = _signals_with_atr(src).filter("signal_long")
    levels = br.level_columns(F.col("close"), F.col("atr_14"), EQUITY, RISK_PER_TRADE, STOP_MULT, TARGET_MULT)
    return sig.withColumns(levels).select(*K, "open_time", "close", "atr_14", "qty", "stop_loss", "take_profit")


def bracket_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long trades with SMA 20/50 entries and fixed ATR stop and target, priced at closes."""
    src = bars(spark, base_dir).select(*K, "open_time", "open", "high", "low", "close")
    return br.bracket_trades(_signals_with_atr(src), notional=RISK_PER_TRADE * EQUITY,
                             stop_mult=STOP_MULT, target_mult=TARGET_MULT)


def sma_atr_trailing_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """SMA 20/50 entries with a 1-ATR stop that trails the close and a 2-ATR take-profit.

    One row per closed trade: entry and exit at closes, the stop at exit (after
    trailing), the target, the reason and the trade's return.
    """
    src = bars(spark, base_dir).select(*K, "open_time", "open", "high", "low", "close")
    trades = br.bracket_trades(_signals_with_atr(src), notional=RISK_PER_TRADE * EQUITY,
                               stop_mult=STOP_MULT, target_mult=TARGET_MULT, trailing=True)
    return trades.withColumn("ret", F.col("exit_price") / F.col("entry_price") - 1.0)


def latest_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol: latest closed bar time, close and SMA 20/50 exit flag.

    Polled 5-minute bars are used where a symbol has them; otherwise the
    symbol's finest landed kline interval.
    """
    snaps = closed_bars(table(spark, base_dir, "bar_snapshots"))
    s_sig = sg.sma_cross(snaps.withColumnRenamed("bar_time", "open_time").select(
        "symbol", "open_time", "open", "close"), FAST, SLOW, keys=["symbol"])
    w_sym = series_window(["symbol"], F.col("open_time").desc())
    snap_last = s_sig.withColumn("_r", F.row_number().over(w_sym)).filter("_r = 1").select(
        "symbol", "open_time", "close", "signal_exit"
    )
    kb = bars(spark, base_dir).select(*K, "open_time", "open", "close")
    finest = kb.select("symbol", "interval").distinct().withColumn("_len", interval_ms("interval"))
    finest = finest.withColumn(
        "_r", F.row_number().over(series_window(["symbol"], F.col("_len").asc()))
    ).filter("_r = 1").select("symbol", "interval")
    k_sig = sg.sma_cross(kb.join(finest, K, "left_semi"), FAST, SLOW)
    k_last = k_sig.withColumn("_r", F.row_number().over(series_window(K, F.col("open_time").desc()))).filter(
        "_r = 1"
    ).select("symbol", "open_time", "close", "signal_exit")
    k_last = k_last.join(snap_last.select("symbol"), "symbol", "left_anti")
    return snap_last.unionByName(k_last)


def open_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions whose latest change (by updated_at, then update_id) left them open."""
    log = table(spark, base_dir, "position_updates")
    cols = ["symbol", "active", "stop_loss", "take_profit"]
    rank = F.struct(F.col("updated_at"), F.col("update_id"))
    latest = log.groupBy("position_id").agg(F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("_v"))
    return latest.select("position_id", *[F.col(f"_v.{c}").alias(c) for c in cols]).filter("active")


def exit_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each open position, whether the latest closed price exits it, and why."""
    pos = open_positions(spark, base_dir)
    prices = latest_prices(spark, base_dir)
    joined = pos.join(prices, "symbol", "left")
    stop = F.nanvl(F.col("stop_loss"), F.lit(None).cast("double"))
    target = F.nanvl(F.col("take_profit"), F.lit(None).cast("double"))
    price = F.col("close")
    reason = (
        F.when(F.coalesce(F.col("signal_exit"), F.lit(False)), F.lit("signal"))
        .when(stop.isNotNull() & (price <= stop), F.lit("stop"))
        .when(target.isNotNull() & (price >= target), F.lit("target"))
    )
    return joined.select(
        F.col("position_id").cast("long"),
        "symbol",
        F.col("open_time").alias("price_time"),
        price.alias("price"),
        reason.isNotNull().alias("should_exit"),
        reason.alias("exit_reason"),
    )


__all__ = [
    "INTERVAL_MS",
    "bracket_levels",
    "bracket_trades",
    "exit_conditions",
    "latest_prices",
    "open_positions",
    "sma_atr_trailing_stop",
]
