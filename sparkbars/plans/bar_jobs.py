"""Jobs over the deduplicated bar table: typing, ordering, indicators and signals.

Each job takes a SparkSession and the folder holding the landed tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars import SERIES_KEYS
from sparkbars.functions.columns import series_window
from sparkbars.operators import indicators as ind
from sparkbars.operators import signals as sg
from sparkbars.operators.blocks import in_blocks, row_numbers
from sparkbars.plans.common import bars, table
from sparkbars.sources.klines import bars_from_klines, normalize_klines

K = list(SERIES_KEYS)
BAR = [*K, "open_time", "open", "high", "low", "close", "volume"]


def normalize_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed kline row typed: UTC timestamps, NaN prices as NULL, decimal text parsed."""
    return normalize_klines(table(spark, base_dir, "klines"))


def order_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series' bars numbered from 0 in time order."""
    placed, number = row_numbers(bars(spark, base_dir))
    return placed.select(*BAR, number.alias("row_no"))


def lookback_filter(
    spark: SparkSession,
    base_dir: str,
    as_of: dt.datetime = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc),
    days: int = 30,
) -> DataFrame:
    """Bars with open_time in [as_of - days, as_of], both ends inclusive.

    The time filter is applied to the raw epoch column, so it reaches the
    Parquet scan and prunes row groups before any shuffle.
    """
    end_ms = int(as_of.timestamp() * 1000)
    start_ms = end_ms - days * 86_400_000
    raw = table(spark, base_dir, "klines").filter(F.col("open_time").between(start_ms, end_ms))
    return bars_from_klines(raw).select(*BAR)


def median_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Midpoint of each bar's high and low."""
    return bars(spark, base_dir).select(*K, "open_time", ind.median_price().alias("median_price"))


def bar_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous close, next open and next open time of every bar."""
    src = bars(spark, base_dir).select(*K, "open_time", "open", "close")
    return in_blocks(src, ind.add_bar_offsets, before=1).select(
        *K, "open_time", "prev_close", "next_open", "next_open_time"
    )


def recent_bars(spark: SparkSession, base_dir: str, n: int = 200) -> DataFrame:
    """The latest `n` bars of every series, newest first (recency 1)."""
    w = series_window(K, F.col("open_time").desc())
    return (
        bars(spark, base_dir)
        .withColumn("recency", F.row_number().over(w))
        .filter(F.col("recency") <= n)  # on the plain row number, so that Spark drops older bars before the shuffle
        .select(*BAR, F.col("recency").cast("long"))
    )


def sma(spark: SparkSession, base_dir: str) -> DataFrame:
    """SMA 20 and 50 of close."""
    src = bars(spark, base_dir).select(*K, "open_time", "close")
    averaged = in_blocks(src, lambda block, keys: ind.add_sma(block, [20, 50], keys=keys), before=50)
    return averaged.select(*K, "open_time", "close", "sma_20", "sma_50")


def ema(spark: SparkSession, base_dir: str) -> DataFrame:
    """EMA 20 and 50 of close, started at the first close."""
    src = bars(spark, base_dir).select(*K, "open_time", "close")
    return ind.add_ema(src, [20, 50]).select(*K, "open_time", "close", "ema_20", "ema_50")


def smma(spark: SparkSession, base_dir: str) -> DataFrame:
    """SMMA 13, 8 and 5 of the median price, undelayed."""
    src = bars(spark, base_dir).select(*K, "open_time", ind.median_price().alias("median_price"))
    return ind.add_smma(src, [13, 8, 5]).select(*K, "open_time", "smma_13", "smma_8", "smma_5")


def indicator_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars with SMA 20/50 and EMA 20/50 of close."""
    return _averages(bars(spark, base_dir).select(*BAR)).select(*BAR, "sma_20", "sma_50", "ema_20", "ema_50")


def _averages(src: DataFrame) -> DataFrame:
    """SMA 20/50, EMA 20/50 and ATR 14."""
    return ind.add_atr(ind.add_sma(ind.add_ema(src, [20, 50]), [20, 50]), 14)


def alligator_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jaw, teeth and lips of every bar."""
    src = bars(spark, base_dir).select(*K, "open_time", "high", "low")
    return ind.add_alligator_lines(src).select(*K, "open_time", "median_price", "jaw", "teeth", "lips")


def true_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """True range of every bar."""
    src = bars(spark, base_dir).select(*K, "open_time", "high", "low", "close")
    return in_blocks(src, ind.add_true_range, before=1).select(*K, "open_time", "true_range")


def atr(spark: SparkSession, base_dir: str) -> DataFrame:
    """True range and its plain 14-bar mean."""
    src = bars(spark, base_dir).select(*K, "open_time", "high", "low", "close")
    averaged = in_blocks(src, lambda block, keys: ind.add_atr(block, 14, keys), before=14)
    return averaged.select(*K, "open_time", "true_range", "atr_14")


def indicator_latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series' newest bar with SMA 20/50, EMA 20/50 and ATR 14 computed over the whole series."""
    src = bars(spark, base_dir).select(*BAR)
    w = series_window(K, F.col("open_time").desc())
    return (
        _averages(src).withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select(*K, "open_time", "close", "sma_20", "sma_50", "ema_20", "ema_50", "atr_14")
    )


def tradable_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a signal on each bar could fill at the next open (and, for the
    Alligator, whether all three lines exist)."""
    src = bars(spark, base_dir).select(*K, "open_time", "open", "high", "low")
    staged = ind.add_alligator_lines(src).withColumn("next_open", F.lead("open").over(series_window(K, "open_time")))
    tradable = F.coalesce(F.col("next_open") > 0, F.lit(False))
    lines_ok = F.col("jaw").isNotNull() & F.col("teeth").isNotNull() & F.col("lips").isNotNull()
    return staged.select(
        *K,
        "open_time",
        "next_open",
        tradable.alias("tradable"),
        (tradable & lines_ok).alias("tradable_alligator"),
    )


def rsi(spark: SparkSession, base_dir: str) -> DataFrame:
    """RSI 14 with SMMA-smoothed gains and losses."""
    src = bars(spark, base_dir).select(*K, "open_time", "close")
    return ind.add_rsi(src, 14).select(*K, "open_time", "rsi_14")


def bollinger_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """20-bar mean of close and bands two population deviations away."""
    src = bars(spark, base_dir).select(*K, "open_time", "close")
    banded = in_blocks(src, lambda block, keys: ind.add_bollinger(block, 20, 2.0, keys=keys), before=20)
    return banded.select(*K, "open_time", "middle", "upper", "lower")


def breakout_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous-20-bar channel and breakouts of the close."""
    src = bars(spark, base_dir).select(*K, "open_time", "high", "low", "close")
    return in_blocks(src, lambda block, keys: ind.add_breakout_levels(block, 20, keys), before=20).select(
        *K, "open_time", "upper", "lower", "breakout_up", "breakout_down"
    )


def vwap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume-weighted typical price accumulated within each UTC day."""
    return ind.add_vwap(bars(spark, base_dir).select(*BAR)).select(*K, "open_time", "vwap")


def sma_cross_signals(spark: SparkSession, base_dir: str, fast: int = 10, slow: int = 50) -> DataFrame:
    """SMA 10/50 crossover flags on every bar."""
    src = bars(spark, base_dir).select(*K, "open_time", "open", "close")
    return in_blocks(src, lambda block, keys: sg.sma_cross(block, fast, slow, keys=keys), before=slow).select(
        *K, "open_time", "close", "next_open", "sma_fast", "sma_slow", "signal_long", "signal_exit"
    )


def ema_cross_signals(spark: SparkSession, base_dir: str, fast: int = 10, slow: int = 50) -> DataFrame:
    """EMA 10/50 crossover flags on every bar."""
    src = bars(spark, base_dir).select(*K, "open_time", "open", "close")
    return sg.signals_in_blocks(src, "ema", fast, slow).select(
        *K, "open_time", "close", "next_open", "ema_fast", "ema_slow", "signal_long", "signal_exit"
    )


def _alligator_src(spark: SparkSession, base_dir: str) -> DataFrame:
    return bars(spark, base_dir).select(*K, "open_time", "open", "high", "low", "close")


def alligator_regime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend and slope states of the Alligator lines."""
    return sg.alligator_regime(_alligator_src(spark, base_dir)).select(
        *K, "open_time", "jaw", "teeth", "lips", "up_trend", "up_slope", "down_trend", "down_slope"
    )


def alligator_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long and short entries on the first bar of a new trend."""
    return sg.alligator_flags(_alligator_src(spark, base_dir)).select(
        *K, "open_time", "close", "long_entry", "short_entry"
    )


def alligator_exits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long and short exits, true while the condition holds."""
    return sg.alligator_flags(_alligator_src(spark, base_dir)).select(
        *K, "open_time", "close", "long_exit", "short_exit"
    )


def alligator_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long, flat or short state after each bar."""
    flagged = sg.alligator_flags(_alligator_src(spark, base_dir))
    return sg.alligator_position(flagged).select(
        *K, "open_time", "long_entry", "short_entry", "long_exit", "short_exit", "position"
    )


def strategy_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Common signal columns of the three strategies with default periods, stacked."""
    src = _alligator_src(spark, base_dir)
    parts = []
    for name in sg.STRATEGIES:
        s = sg.signals_in_blocks(src, name)
        parts.append(
            s.select(*K, F.lit(name).alias("strategy"), "open_time", "signal_long", "signal_exit", "next_open")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def last_closed_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    """SMA 10/50 flags of each series' second-to-last bar."""
    src = bars(spark, base_dir).select(*K, "open_time", "open", "close")
    crossed = in_blocks(src, lambda block, keys: sg.sma_cross(block, 10, 50, keys=keys), before=50)
    return sg.last_closed(crossed).select(
        *K, "open_time", "close", "signal_long", "signal_exit"
    )
