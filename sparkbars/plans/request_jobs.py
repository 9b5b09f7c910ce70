"""Backtests submitted as requests: validate each one, run the valid ones.

Requests with identical parameters share one evaluation (a parameter set is
the key of the backtest), and every request gets its own result row. A
request's bars are found with an equi-join on (symbol, interval) plus its time
window, so each request reads only the bars it asked for.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sparkbars.functions.columns import nan_to_null, price_decimal, running, series_window
from sparkbars.operators import backtest as bt
from sparkbars.operators.indicators import PERIOD_DECIMAL, SUM_DECIMAL, WINDOW_DECIMAL, add_ewm
from sparkbars.operators.signals import STRATEGIES, cross_flags, signals_in_blocks
from sparkbars.plans.common import report_stats, table, work_dir
from sparkbars.sources import files
from sparkbars.sources.klines import bars_from_klines

PARAM_FIELDS = ["symbol", "interval", "start", "end", "strategy", "fast", "slow", "e0", "fee"]
SETTINGS = ["param", "strategy", "fast", "slow", "_e0", "_fee"]


def normalized_requests(requests: DataFrame) -> DataFrame:
    """Requests with names normalised, defaults filled and a rejection reason (NULL if valid)."""
    strategy = F.lower(F.trim(F.col("strategy")))
    is_cross = strategy.isin("sma", "ema")
    fast = F.coalesce(F.col("fast"), F.lit(10))
    slow = F.coalesce(F.col("slow"), F.lit(50))
    reason = (
        F.when(strategy.isNull() | ~strategy.isin(*STRATEGIES), F.lit("unknown strategy"))
        .when(is_cross & ((fast >= slow) | (fast < 1)), F.lit("fast must be at least 1 and below slow"))
        .when(F.col("lookback_days") < 1, F.lit("lookback must be at least one day"))
    )
    return requests.select(
        "request_id",
        strategy.alias("strategy"),
        F.regexp_replace("symbol", "/", "").alias("symbol"),
        F.col("timeframe").alias("interval"),
        F.when(is_cross, fast).cast("int").alias("fast"),
        F.when(is_cross, slow).cast("int").alias("slow"),
        (F.col("as_of") - F.make_dt_interval(F.col("lookback_days"))).alias("start"),
        F.col("as_of").alias("end"),
        F.coalesce(nan_to_null("initial_equity"), F.lit(bt.DEFAULT_EQUITY)).alias("e0"),
        F.coalesce(nan_to_null("fee_rate"), F.lit(bt.DEFAULT_FEE)).alias("fee"),
        reason.alias("reason"),
    )


def param_key() -> Column:
    """A digest of a request's parameters. Every bar of a request carries it, so it is short."""
    exact = [F.unix_micros(c) if c in ("start", "end") else F.col(c) for c in PARAM_FIELDS]
    return F.md5(F.to_json(F.array(*[c.cast("string") for c in exact])))


def requested_bars(spark: SparkSession, base_dir: str, wanted: DataFrame) -> DataFrame:
    """The bars of each parameter set, with its strategy, periods, equity and fee.

    Landed rows outside the requested series and times go before anything is deduplicated.
    """
    spans = wanted.groupBy("symbol", "interval").agg(
        F.unix_millis(F.min("start")).alias("_from"), F.unix_millis(F.max("end")).alias("_to")
    )
    landed = table(spark, base_dir, "klines")
    asked = landed.join(spans, ["symbol", "interval"]).filter(F.col("open_time").between(F.col("_from"), F.col("_to")))
    bars = bars_from_klines(asked.select(landed.columns)).filter(F.col("close").isNotNull())
    bars = bars.select("symbol", "interval", "open_time", "open", "high", "low", "close")
    matched = bars.join(wanted, ["symbol", "interval"]).filter(F.col("open_time").between(F.col("start"), F.col("end")))
    return matched.select(*SETTINGS, "open_time", "open", "high", "low", "close")


def request_signals(bars: DataFrame) -> DataFrame:
    """Flags of every parameter set's own strategy and periods; any number of periods may occur."""
    alligator = signals_in_blocks(bars.filter("strategy = 'alligator'"), "alligator", keys=["param"])
    parts = [sma_flags(bars.filter("strategy = 'sma'")), ema_flags(bars.filter("strategy = 'ema'")), alligator]
    columns = ["param", "_e0", "_fee", "open_time", "close", "next_open", "signal_long", "signal_exit"]
    parts = [p.select(*columns, F.col("tradable_extra") if p is alligator else F.lit(True).alias("tradable_extra")) for p in parts]
    return parts[0].unionAll(parts[1]).unionAll(parts[2])


def sma_flags(bars: DataFrame) -> DataFrame:
    """SMA crossovers whose periods stand in the columns fast and slow; closes are not NULL.

    A window's sum is the running sum less the one `fast` or `slow` bars earlier. Each running
    sum is handed on to the rows that need it, by their number, so a row costs the same for any period.
    """
    w = series_window(["param"], "open_time")
    numbered = bars.withColumns(
        {"_at": F.row_number().over(w), "_sum": F.sum(price_decimal("close")).over(running(w)).cast(SUM_DECIMAL),
         "next_open": F.lead("open").over(w)}
    )
    own = F.struct(*SETTINGS[1:], "open_time", "close", "next_open", "_sum")
    handed = numbered.select("param", "_sum", own.alias("_own"), F.posexplode(
        F.array(F.col("_at"), F.col("_at") + F.col("fast"), F.col("_at") + F.col("slow"))).alias("_use", "_at"))
    met = handed.groupBy("param", "_at").agg(
        *[F.max(F.when(F.col("_use") == use, F.col(c))).alias(name)
          for use, c, name in ((0, "_own", "_row"), (1, "_sum", "_before_fast"), (2, "_sum", "_before_slow"))]
    ).filter(F.col("_row").isNotNull()).select("param", "_at", "_row.*", "_before_fast", "_before_slow")

    def window_sum(before: str) -> Column:
        return (F.col("_sum") - F.coalesce(before, F.lit(0).cast(SUM_DECIMAL))).cast(WINDOW_DECIMAL)

    # Compared as sum_fast * slow with sum_slow * fast, without rounding, so equal means never cross.
    apart = F.signum(window_sum("_before_fast") * F.col("slow").cast(PERIOD_DECIMAL)
                     - window_sum("_before_slow") * F.col("fast").cast(PERIOD_DECIMAL))
    compared = met.withColumn("_apart", F.when(F.col("_at") >= F.col("slow"), apart))
    return compared.withColumns(cross_flags(F.col("_apart"), F.lag("_apart").over(w)))


def ema_flags(bars: DataFrame) -> DataFrame:
    """EMA crossovers whose periods stand in the columns fast and slow."""

    w = series_window(["param"], "open_time")
    weighted = bars.withColumns({f"_{c}_weight": 2.0 / (F.col(c) + 1.0) for c in ("fast", "slow")})
    averaged = add_ewm(weighted, [("close", f"_{c}_ema", f"_{c}_weight") for c in ("fast", "slow")], ["param"])
    crossed = averaged.withColumn("_apart", F.col("_fast_ema") - F.col("_slow_ema"))
    return crossed.withColumns({**cross_flags(F.col("_apart"), F.lag("_apart").over(w)), "next_open": F.lead("open").over(w)})


def backtest_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate every request and report the strategy's statistics for the valid ones.

    Rejected requests are kept with their reason; accepted requests' statistics
    are also written as JSON records.
    """
    req = normalized_requests(table(spark, base_dir, "run_requests"))
    valid = req.filter(F.col("reason").isNull())
    wanted = valid.select(*PARAM_FIELDS).distinct().withColumn("param", param_key())
    wanted = wanted.withColumnsRenamed({"e0": "_e0", "fee": "_fee"})
    sig = request_signals(requested_bars(spark, base_dir, wanted))
    ledger = bt.simulate_long_only(sig, "_e0", "_fee", keys=["param"])
    stats = report_stats(bt.performance_summary(ledger, "_e0", keys=["param"]), ["param"])

    keyed = req.withColumn("param", param_key())
    out = keyed.join(stats, "param", "left").withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(F.col("final_equity").isNull(), F.lit("fewer than 2 bars")))
    )
    status = F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected"))
    result = out.select(
        F.col("request_id").cast("long"),
        status.alias("status"),
        "strategy",
        F.when(F.col("reason").isNull(), F.col("fast")).alias("fast"),
        F.when(F.col("reason").isNull(), F.col("slow")).alias("slow"),
        *[F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in
          ("initial_equity", "final_equity", "total_return", "max_drawdown", "sharpe_approx", "num_trades")],
        "reason",
    )
    saved = work_dir(spark, "backtest_requests")
    result.write.mode("overwrite").parquet(f"{saved}/all")
    back = spark.read.parquet(f"{saved}/all")
    files.write_json(back.filter("status = 'ok'").drop("reason"), f"{saved}/accepted_json")
    back.filter("status = 'rejected'").select("request_id", "strategy", "reason").write.mode("overwrite").parquet(
        f"{saved}/rejected"
    )
    return back.drop("reason")
