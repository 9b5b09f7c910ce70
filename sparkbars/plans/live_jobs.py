"""What live trading did: results of the positions in the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.functions.columns import interval_ms, price_decimal, series_window
from sparkbars.operators.asof import latest_known
from sparkbars.operators.backtest import DEFAULT_FEE, performance_summary, simulate_long_only
from sparkbars.operators.indicators import add_exact_sums
from sparkbars.operators.signals import cross_flags, exact_cross_sign, sma_cross
from sparkbars.plans.common import table
from sparkbars.sources.klines import bars_from_klines
from sparkbars.sources.snapshots import BAR_MINUTES, closed_bars, closed_flag, ntz_as_utc


def closed_positions(log: DataFrame) -> DataFrame:
    """One row per position that was opened and closed, in the order in which changes took effect.

    The first active row opens a position, the next inactive one closes it.
    """
    at = F.struct("updated_at", "update_id")
    opening = F.min_by(F.struct("symbol", "qty", "entry_price", "entry_time"), at)
    opened = log.filter("active").groupBy("position_id").agg(F.min(at).alias("_opened"), opening.alias("_open"))
    closing = log.filter("NOT active").select("position_id", at.alias("_closed"))
    closed = opened.join(closing, "position_id").filter(F.col("_closed") > F.col("_opened"))
    ended = closed.groupBy("position_id").agg(F.first("_open").alias("_open"), F.min("_closed.updated_at").alias("exit_time"))
    return ended.select("position_id", "_open.*", "exit_time")


def market_prices(spark: SparkSession, base_dir: str, symbols: DataFrame) -> DataFrame:
    """Opens and closes (``exit_price``) of `symbols` with the bar's open time and when it closed.

    Polled bars come first; symbols that are not polled take the finest bars landed for them.
    """
    minutes = F.make_dt_interval(mins=F.lit(BAR_MINUTES))
    snapshots = table(spark, base_dir, "bar_snapshots")
    polled = closed_bars(snapshots.join(symbols, "symbol", "left_semi")).select(
        "symbol", F.col("bar_time").alias("price_time"), (F.col("bar_time") + minutes).alias("known_at"), "open", F.col("close").alias("exit_price")
    )
    rest = symbols.join(snapshots, "symbol", "left_anti")
    landed = table(spark, base_dir, "klines").join(rest, "symbol", "left_semi").withColumn("_step", interval_ms("interval"))
    finest = landed.groupBy("symbol").agg(F.min("_step").alias("_step"))
    bars = bars_from_klines(landed.join(finest, ["symbol", "_step"]).drop("_step")).filter("close IS NOT NULL")
    closes = F.timestamp_millis(F.unix_millis("open_time") + interval_ms("interval"))
    return polled.unionByName(
        bars.select("symbol", F.col("open_time").alias("price_time"), closes.alias("known_at"), "open", F.col("close").alias("exit_price"))
    )


def live_trade_results(spark: SparkSession, base_dir: str, fee_rate: float = DEFAULT_FEE) -> DataFrame:
    """Each closed live position with the last price known at its exit, its profit and return after fees."""
    positions = closed_positions(table(spark, base_dir, "position_updates"))
    prices = market_prices(spark, base_dir, positions.select("symbol").distinct())
    priced = latest_known(positions, "exit_time", prices, "known_at", ["price_time", "exit_price"])
    received, paid = F.col("exit_price") * (1 - fee_rate), F.col("entry_price") * (1 + fee_rate)
    return priced.select(
        "position_id", "symbol", "qty", "entry_price", "entry_time", "exit_time", "price_time", "exit_price",
        (F.col("qty") * (received - paid)).alias("profit"),
        (F.try_divide(received, paid) - 1.0).alias("ret"),
    )


def live_versus_backtest(
    spark: SparkSession, base_dir: str, fast: int = 20, slow: int = 50, fee_rate: float = DEFAULT_FEE
) -> DataFrame:
    """Per live-traded symbol, its return beside that of the SMA crossover and of plain holding.

    All three cover the time from the first live entry to the last exit. The strategy starts flat
    there, but its averages know the bars before. With fewer than two bars in that time, only the
    live columns are filled.
    """
    trades = live_trade_results(spark, base_dir, fee_rate).filter("ret IS NOT NULL AND entry_time IS NOT NULL")
    lived = trades.groupBy("symbol").agg(
        F.min("entry_time").alias("start_time"),
        F.max("exit_time").alias("end_time"),
        F.count(F.lit(1)).alias("live_trades"),
        (F.product(1 + F.col("ret")) - 1).alias("live_return"),
    )
    by_time = {"keys": ["symbol"], "order": "price_time"}
    bars = market_prices(spark, base_dir, lived.select("symbol")).withColumnRenamed("exit_price", "close")
    flagged = sma_cross(bars, fast, slow, **by_time).join(lived.select("symbol", "start_time", "end_time"), "symbol")
    during = flagged.filter("price_time >= start_time AND known_at <= end_time").select(
        "symbol", "price_time", "open", "close", "signal_long", "signal_exit"
    )
    during = during.withColumn("next_open", F.lead("open").over(series_window(["symbol"], "price_time")))
    strategy = performance_summary(simulate_long_only(during, fee_rate=fee_rate, **by_time), **by_time)
    held = during.groupBy("symbol").agg(F.min_by("open", "price_time").alias("_bought"), F.max_by("close", "price_time").alias("_sold"))
    hold_return = F.when(F.col("_bought") > 0, F.col("_sold") * (1 - fee_rate) / (F.col("_bought") * (1 + fee_rate)) - 1)
    tested = strategy.join(held, "symbol").select(
        "symbol", F.col("total_return").alias("strategy_return"), F.col("num_trades").alias("strategy_trades"), hold_return.alias("hold_return")
    )
    return lived.join(tested, "symbol", "left").select(
        "symbol", "start_time", "end_time", "live_trades", "live_return", "strategy_return", "strategy_trades", "hold_return"
    )


def signal_repaint(spark: SparkSession, base_dir: str, fast: int = 20, slow: int = 50) -> DataFrame:
    """For every polled bar that was still forming, its crossover flags then and once it had closed.

    The flags seen then take the bar's close of that poll and the closed bars before it. A bar
    that no poll shows closed has NULL final values. Sums are exact, so equal closes give equal flags.
    """
    snapshots = table(spark, base_dir, "bar_snapshots")
    seen = snapshots.filter(~closed_flag()).dropDuplicates(["snapshot_id", "ts"])
    seen = seen.select("snapshot_id", "ts", "symbol", "polled_at", F.col("close").alias("seen_close"))
    bars = closed_bars(snapshots)
    summed = add_exact_sums(bars, "close", [fast - 1, fast, slow - 1, slow], ["symbol"], "ts")
    summed = summed.withColumn("before", exact_cross_sign(fast, slow))
    sums = [f"_sum{fast - 1}", f"_sum{slow - 1}"]
    earlier = F.timestamp_micros(F.unix_micros(ntz_as_utc("ts")) - 1)
    known = latest_known(seen.withColumn("_earlier", earlier), "_earlier", summed, "bar_time", ["before", *sums])
    close = price_decimal("seen_close")
    added = known.withColumns({f"_with{n}": F.col(f"_sum{n - 1}") + close for n in (fast, slow)})
    flags = cross_flags(exact_cross_sign(fast, slow, "_with"), F.col("before"))
    final = sma_cross(bars, fast, slow, keys=["symbol"], order="ts").select(
        "symbol", "ts", F.col("close").alias("final_close"), F.col("signal_long").alias("final_long"), F.col("signal_exit").alias("final_exit")
    )
    judged = added.withColumns({"seen_long": flags["signal_long"], "seen_exit": flags["signal_exit"]}).join(final, ["symbol", "ts"], "left")
    changed = (F.col("seen_long") != F.col("final_long")) | (F.col("seen_exit") != F.col("final_exit"))
    return judged.select(
        "snapshot_id", "ts", "symbol", "polled_at", "seen_close", "seen_long", "seen_exit",
        "final_close", "final_long", "final_exit", changed.alias("repainted"),
    )
