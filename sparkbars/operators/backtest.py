"""Long-only, all-in strategy accounting in closed form.

Sequential rule, per series in time order, over every row but the last: a row
is tradable when the next bar's open is present and above 0 (and any extra
strategy condition holds). On a tradable row, a held position is sold at the
next open on an exit signal; then, if flat, an entry signal buys with all the
cash. Each side pays ``fee_rate`` of the traded value. Equity is cash plus the
holding valued at the row's close.

Because the strategy is always all-in, that loop has a closed form in window
functions, so no row-by-row simulator is needed:

* ``held`` is the last of (entry -> true, exit -> false) so far, default false;
* a sell is an exit while the previous row held; a buy is an entry while
  flat before the row or on a row that sold;
* cash after k trades is ``initial * prod(exit*(1-f) / (entry*(1+f)))``;
* a position's quantity is the cash at its buy over ``entry*(1+f)``.

All windows share one partitioning and ordering, so the plan has one exchange
and one sort per series table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars import SERIES_KEYS, TIME_COL
from sparkbars.functions.columns import running, series_window, utc_date

DEFAULT_EQUITY = 10_000.0
DEFAULT_FEE = 0.001
# Periods per year used by the strategy reports (252 days of 24 bars), whatever the bar interval.
REPORT_PERIODS = 252 * 24
# Periods per year of the standalone Sharpe ratio (hourly bars over 365 days).
HOURLY_PERIODS = 365 * 24


def simulate_long_only(
    sig: DataFrame,
    initial_equity: float | str = DEFAULT_EQUITY,
    fee_rate: float | str = DEFAULT_FEE,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
    slippage: float = 0.0,
) -> DataFrame:
    """Per-row ledger of the long-only strategy.

    `sig` needs ``close``, ``next_open``, ``signal_long``, ``signal_exit`` and
    may carry ``tradable_extra``. `initial_equity` and `fee_rate` are numbers
    or the names of columns holding them (constant within a series).

    Adds: ``walked`` (every row but the series' last), ``tradable``, ``buy``,
    ``sell``, ``held``, ``trade_id``, ``qty`` (held after the row), ``cash``
    (after the row's fills), ``equity``, and on sell rows ``entry_time``,
    ``entry_price``, ``exit_price``, ``pnl`` (sale proceeds), ``ret`` and
    ``profit`` (proceeds minus cash at entry); on buy rows ``buy_qty``.

    `slippage` moves every fill to the worse side: buys fill at
    ``next_open * (1 + slippage)`` and sells at ``next_open * (1 - slippage)``.
    """
    w = series_window(keys, order)
    run = running(w)
    before = running(w, -1)
    f = F.col(fee_rate) if isinstance(fee_rate, str) else F.lit(float(fee_rate))
    e0 = F.col(initial_equity) if isinstance(initial_equity, str) else F.lit(float(initial_equity))
    nxt = F.col("next_open")
    buy_px = nxt * (1.0 + float(slippage)) if slippage else nxt
    sell_px = nxt * (1.0 - float(slippage)) if slippage else nxt
    extra = F.coalesce(F.col("tradable_extra"), F.lit(False)) if "tradable_extra" in sig.columns else F.lit(True)

    staged = sig.withColumn("walked", F.lead(order).over(w).isNotNull())
    tradable = F.col("walked") & F.coalesce(nxt > 0, F.lit(False)) & extra
    staged = staged.withColumns(
        {
            "tradable": tradable,
            "_e": tradable & F.coalesce(F.col("signal_long"), F.lit(False)),
            "_x": tradable & F.coalesce(F.col("signal_exit"), F.lit(False)),
        }
    )
    latch = F.when(F.col("_e"), True).when(F.col("_x"), False)
    staged = staged.withColumns(
        {
            "held": F.coalesce(F.last(latch, ignorenulls=True).over(run), F.lit(False)),
            "_prev_held": F.coalesce(F.last(latch, ignorenulls=True).over(before), F.lit(False)),
        }
    )
    staged = staged.withColumns(
        {
            "sell": F.col("_prev_held") & F.col("_x"),
            "buy": F.col("_e") & (~F.col("_prev_held") | F.col("_x")),
        }
    )
    staged = staged.withColumns(
        {
            "trade_id": F.sum(F.col("buy").cast("long")).over(run),
            "_entry_price": F.last(F.when(F.col("buy"), buy_px), ignorenulls=True).over(before),
            "_entry_time": F.last(F.when(F.col("buy"), F.col(order)), ignorenulls=True).over(before),
        }
    )
    growth = F.when(F.col("sell"), (sell_px * (1.0 - f)) / (F.col("_entry_price") * (1.0 + f)))
    staged = staged.withColumn("_cash_level", e0 * F.coalesce(F.product(growth).over(run), F.lit(1.0)))
    staged = staged.withColumn("buy_qty", F.when(F.col("buy"), F.col("_cash_level") / (buy_px * (1.0 + f))))
    staged = staged.withColumns(
        {
            "_qty_ff": F.last("buy_qty", ignorenulls=True).over(run),
            "_entry_cash": F.last(F.when(F.col("buy"), F.col("_cash_level")), ignorenulls=True).over(before),
        }
    )
    sell = F.col("sell")
    return staged.withColumns(
        {
            "qty": F.when(F.col("held"), F.col("_qty_ff")).otherwise(F.lit(0.0)),
            "cash": F.when(F.col("held"), F.lit(0.0)).otherwise(F.col("_cash_level")),
            "sell_cash": F.when(sell, F.col("_cash_level")),
            "entry_time": F.when(sell, F.col("_entry_time")),
            "entry_price": F.when(sell, F.col("_entry_price")),
            "exit_price": F.when(sell, sell_px),
            "pnl": F.when(sell, F.col("_cash_level")),
            "ret": F.when(sell, (sell_px * (1.0 - f)) / (F.col("_entry_price") * (1.0 + f)) - 1.0),
            "profit": F.when(sell, F.col("_cash_level") - F.col("_entry_cash")),
            "sell_qty": F.when(sell, F.last("buy_qty", ignorenulls=True).over(before)),
        }
    ).withColumn(
        "equity", F.when(F.col("held"), F.col("qty") * F.col("close")).otherwise(F.col("_cash_level"))
    ).drop("_e", "_x", "_prev_held", "_entry_price", "_entry_time", "_cash_level", "_qty_ff", "_entry_cash")


def equity_curve(ledger: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL) -> DataFrame:
    """Equity on every row but the last; an open position is valued at the close."""
    return ledger.filter("walked").select(*keys, order, "equity")


def trade_ledger(ledger: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL) -> DataFrame:
    """One row per closed trade; times are the signal bars', prices the next opens."""
    return ledger.filter("sell").select(
        *keys,
        "entry_time",
        F.col(order).alias("exit_time"),
        "entry_price",
        "exit_price",
        "pnl",
        "ret",
        "profit",
    )


def trade_excursions(
    ledger: DataFrame, high: str, low: str, unit: str, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL
) -> DataFrame:
    """How far price ran for and against each closed trade while it was held.

    A trade is held on the rows after its entry row up to its exit row. `unit` names the
    column, read on the entry row, that distances from the entry price are measured in;
    they are NULL where it is NULL or 0. A row that sells and buys again belongs to the trade sold.
    """
    entry_unit = F.last(F.when(F.col("buy"), F.struct(F.col(unit).alias("unit"))), ignorenulls=True)
    staged = ledger.withColumn("_unit", entry_unit.over(running(series_window(keys, order), -1)))
    held = staged.filter("sell OR (held AND NOT buy)").withColumn("_trade", F.col("trade_id") - F.col("buy").cast("int"))
    sold = F.first(F.when(F.col("sell"), F.struct("entry_time", F.col(order).alias("exit_time"), "entry_price", "ret")), ignorenulls=True)
    trades = held.groupBy(*keys, "_trade").agg(
        sold.alias("_sold"),
        F.count(F.lit(1)).alias("held_bars"),
        F.max(high).alias("best_price"),
        F.min(low).alias("worst_price"),
        F.first("_unit.unit").alias(unit),
    )
    closed = trades.filter("_sold IS NOT NULL").select(*keys, "_sold.*", "held_bars", "best_price", "worst_price", unit)
    return closed.withColumns(
        {f"{side}_distance": F.try_divide(F.col(f"{side}_price") - F.col("entry_price"), F.col(unit)) for side in ("best", "worst")}
    )


def fills(
    ledger: DataFrame,
    fee_rate: float = DEFAULT_FEE,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
) -> DataFrame:
    """Every fill: side, price (next open), quantity, fee and cash after it.

    A sell comes before a buy on the same row.
    """
    f = float(fee_rate)
    sells = ledger.filter("sell").select(
        *keys,
        order,
        F.lit("SELL").alias("side"),
        F.col("next_open").alias("price"),
        F.col("sell_qty").alias("qty"),
        (F.col("sell_qty") * F.col("next_open") * f).alias("fee"),
        F.col("sell_cash").alias("cash_after"),
    )
    buys = ledger.filter("buy").select(
        *keys,
        order,
        F.lit("BUY").alias("side"),
        F.col("next_open").alias("price"),
        F.col("buy_qty").alias("qty"),
        (F.col("buy_qty") * F.col("next_open") * f).alias("fee"),
        F.lit(0.0).alias("cash_after"),
    )
    return sells.unionByName(buys)


def holding_periods(ledger: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL) -> DataFrame:
    """Per walked row: whether it bought or sold, whether a position is open after it,
    and the number of buys so far."""
    return ledger.filter("walked").select(*keys, order, "buy", "sell", "held", "trade_id")


def add_curve_measures(curve: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL) -> DataFrame:
    """Per equity row: ``ret`` (relative change, first 0), ``running_max`` and ``drawdown``."""
    w = series_window(keys, order)
    run = running(w)
    return curve.withColumns(
        {
            "ret": F.coalesce(F.try_divide(F.col("equity"), F.lag("equity").over(w)) - 1.0, F.lit(0.0)),
            "running_max": F.max("equity").over(run),
        }
    ).withColumn("drawdown", F.try_divide(F.col("equity"), F.col("running_max")) - 1.0)


def sharpe_expr(mean, sd, periods: float) -> F.Column:
    """mean / population deviation * sqrt(periods); 0 unless the deviation is positive."""
    return F.when(sd > 0, mean / sd * math.sqrt(periods)).otherwise(F.lit(0.0))


def performance_summary(
    ledger: DataFrame,
    initial_equity: float | str = DEFAULT_EQUITY,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
    periods_per_year: float = REPORT_PERIODS,
    counted: Sequence[str] = (),
) -> DataFrame:
    """The six statistics per series from a ledger of :func:`simulate_long_only`.

    For each flag in `counted`, the number of rows where it is true comes along under its name.
    A series with fewer than two bars has no equity row and gives no row.
    """
    curve = ledger.filter("walked")
    e0 = F.col(initial_equity) if isinstance(initial_equity, str) else F.lit(float(initial_equity))
    cols = [*keys, order, "equity", "sell", *counted] + ([initial_equity] if isinstance(initial_equity, str) else [])
    measured = add_curve_measures(curve.select(*cols), keys, order).withColumn("_e0", e0)
    stats = measured.groupBy(*keys).agg(
        F.first("_e0").alias("initial_equity"),
        F.max_by("equity", order).alias("final_equity"),
        F.min("drawdown").alias("max_drawdown"),
        F.avg("ret").alias("_mean"),
        F.stddev_pop("ret").alias("_sd"),
        F.count_if(F.col("sell")).alias("num_trades"),
        *[F.count_if(F.col(c)).alias(c) for c in counted],
    )
    return stats.select(
        *keys,
        F.col("initial_equity").cast("double"),
        "final_equity",
        (F.col("final_equity") / F.col("initial_equity") - 1.0).alias("total_return"),
        "max_drawdown",
        sharpe_expr(F.col("_mean"), F.col("_sd"), periods_per_year).alias("sharpe_approx"),
        F.col("num_trades").cast("long"),
        *counted,
    )


def sharpe_ratio(
    curve: DataFrame,
    rf: float = 0.0,
    periods_per_year: float = HOURLY_PERIODS,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
) -> DataFrame:
    """Sharpe ratio of per-row returns in excess of ``rf / periods_per_year``."""
    measured = add_curve_measures(curve, keys, order).withColumn(
        "_x", F.col("ret") - float(rf) / float(periods_per_year)
    )
    stats = measured.groupBy(*keys).agg(F.avg("_x").alias("_m"), F.stddev_pop("_x").alias("_sd"))
    return stats.select(*keys, sharpe_expr(F.col("_m"), F.col("_sd"), periods_per_year).alias("sharpe_ratio"))


def daily_drawdown(
    curve: DataFrame,
    limit: float = 0.03,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
) -> DataFrame:
    """Per series and UTC day: the fall of equity below the day's opening equity.

    The opening equity is the last equity before the day (whatever the gap), or
    the day's first equity for the first day. ``breached`` when the fall reaches
    `limit`.
    """
    w = series_window(keys, order)
    staged = curve.withColumns(
        {"day": utc_date(order), "_open": F.coalesce(F.lag("equity").over(w), F.col("equity"))}
    )
    days = staged.groupBy(*keys, "day").agg(
        F.min_by("_open", order).alias("day_open_equity"), F.min("equity").alias("_low")
    )
    dd = F.least(F.lit(0.0), F.col("_low") / F.col("day_open_equity") - 1.0)
    return days.select(*keys, "day", "day_open_equity", dd.alias("day_drawdown")).withColumn(
        "breached", F.col("day_drawdown") <= -float(limit)
    )


def pooled_growth(
    curves: DataFrame,
    pools: Sequence[str],
    stake: float = DEFAULT_EQUITY,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
) -> DataFrame:
    """Growth per UTC day of pools that put `stake` on each of their series.

    `curves` holds equity rows of all series, and the columns `pools` that tell the pools
    apart. A series stands at 1 before its first row and at its last value after its last.
    Each series adds its changes on the days it has rows; their running sum by day is the
    pool's growth, so no series is filled up day by day. Adds ``growth``, ``ret`` (against the
    day before, 1 at first), ``drawdown`` (from the highest growth, 1 included) and
    ``active_series``, without skipping a day.
    """
    series = [*pools, *keys]
    last = curves.groupBy(*series, utc_date(order).alias("day")).agg((F.max_by("equity", order) / stake).alias("_level"))
    before = F.coalesce(F.lag("_level").over(series_window(series, "day")), F.lit(1.0))
    moves = last.withColumns({"_move": F.col("_level") - before, "_new": F.lag("day").over(series_window(series, "day")).isNull()})
    days = moves.groupBy(*pools, "day").agg(
        F.sum("_move").alias("_move"), F.count_if("_new").alias("_new"), F.count(F.lit(1)).alias("active_series")
    )
    span = days.groupBy(*pools).agg(F.sum("_new").alias("_series"), F.sequence(F.min("day"), F.max("day")).alias("_days"))
    all_days = span.select(*pools, "_series", F.explode("_days").alias("day")).join(days, [*pools, "day"], "left")
    w = series_window(list(pools), "day")
    grown = all_days.withColumn("growth", 1.0 + F.coalesce(F.sum("_move").over(running(w)), F.lit(0.0)) / F.col("_series"))
    return grown.select(
        *pools,
        "day",
        "growth",
        (F.col("growth") / F.coalesce(F.lag("growth").over(w), F.lit(1.0)) - 1.0).alias("ret"),
        (F.col("growth") / F.greatest(F.max("growth").over(running(w)), F.lit(1.0)) - 1.0).alias("drawdown"),
        F.coalesce("active_series", F.lit(0)).alias("active_series"),
    )


__all__ = [
    "DEFAULT_EQUITY",
    "DEFAULT_FEE",
    "HOURLY_PERIODS",
    "REPORT_PERIODS",
    "add_curve_measures",
    "daily_drawdown",
    "equity_curve",
    "fills",
    "holding_periods",
    "performance_summary",
    "pooled_growth",
    "sharpe_expr",
    "sharpe_ratio",
    "simulate_long_only",
    "trade_excursions",
    "trade_ledger",
]
