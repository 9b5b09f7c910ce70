"""A daily loss limit: after a day's equity has fallen too far, nothing is bought until the next day.

Whether a day breaches the limit depends on the position it starts with, and that on the
days before. An all-in account's equity relative to the day's opening does not depend on
its size, though, so each day is worked out for both possible starts, flat and holding.
That gives a map from the position at a day's start to the one at its end; composing these
maps along the series tells the real start of every day. All of it is window functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars import SERIES_KEYS, TIME_COL
from sparkbars.functions.columns import running, series_window, utc_date
from sparkbars.operators.backtest import DEFAULT_FEE


def _last(value: Column, frame) -> Column:
    return F.last(value, ignorenulls=True).over(frame)


def _first_breach(start: bool, day: Sequence[str], order: str, fee: float, limit: float) -> tuple[list[dict[str, Column]], str]:
    """Steps that find the first breach of a day started flat or holding, and the name of its column.

    Up to that row the limit changes nothing, so the plain account's rule holds.
    """
    w = series_window(day, order)
    run, before, whole = running(w), running(w, -1), Window.partitionBy(*day)
    tag = f"_{int(start)}"
    enter, leave, price = F.col("_enter"), F.col("_leave"), F.col("next_open")
    latch = F.when(enter, True).when(leave, False)
    held, was = F.coalesce(_last(latch, run), F.lit(start)), F.coalesce(_last(latch, before), F.lit(start))
    carried = F.col("_previous_close") if start else F.lit(None).cast("double")
    basis = F.when(F.col(f"_buy{tag}"), price * (1 + fee))
    factor = F.when(F.col(f"_was{tag}") & leave, F.try_divide(price * (1 - fee), F.col(f"_basis{tag}")))
    close = F.when(F.col("_walked"), F.col("close"))  # a series' last row has no equity and cannot breach
    worth = F.when(F.col(f"_held{tag}"), F.try_divide(close, F.col(f"_paid{tag}"))).otherwise(1.0)
    opening = F.when(F.col("_previous_close").isNull(), F.first(f"_equity{tag}").over(run)).otherwise(1.0)
    steps = [
        {f"_held{tag}": held, f"_was{tag}": was},
        {f"_buy{tag}": enter & (~F.col(f"_was{tag}") | leave)},
        {f"_basis{tag}": F.coalesce(_last(basis, before), carried), f"_paid{tag}": F.coalesce(_last(basis, run), carried)},
        {f"_equity{tag}": F.coalesce(F.product(factor).over(run), F.lit(1.0)) * worth},
        {f"_breach{tag}": F.try_divide(F.col(f"_equity{tag}"), opening) - 1 <= -limit},
        {f"_stop{tag}": F.min(F.when(F.col(f"_breach{tag}"), F.col(order))).over(whole)},
        {f"_end{tag}": F.coalesce(_last(F.when(enter & ~_after(order, f"_stop{tag}"), True).when(leave, False), run), F.lit(start))},
    ]
    return steps, f"_stop{tag}"


def _after(order: str, stop: str) -> Column:
    return F.coalesce(F.col(order) > F.col(stop), F.lit(False))


def limit_daily_loss(
    sig: DataFrame,
    limit: float = 0.03,
    fee_rate: float = DEFAULT_FEE,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
) -> DataFrame:
    """Take the entry flags after each UTC day's first breach out of `sig`, the input of a long-only account.

    A row breaches when equity is `limit` or more below the last equity before the day (on
    a series' first day: the day's first). Adds ``day``, ``breach_time`` (NULL on days
    without one) and ``blocked``, the flags that were taken out.
    """
    # Time order, written so that windows over a series and over its days need the same sort of the rows.
    w = series_window(keys, ["day", order])
    day = [*keys, "day"]
    extra = F.coalesce(F.col("tradable_extra"), F.lit(False)) if "tradable_extra" in sig.columns else F.lit(True)
    walked = F.lead(order).over(w).isNotNull()
    fillable = walked & F.coalesce(F.col("next_open") > 0, F.lit(False)) & extra
    rows = sig.withColumn("day", utc_date(order)).withColumns(
        {
            "_walked": walked,
            "_enter": fillable & F.coalesce("signal_long", F.lit(False)),
            "_leave": fillable & F.coalesce("signal_exit", F.lit(False)),
            "_before": F.lag("close").over(w),
        }
    )
    rows = rows.withColumn("_previous_close", F.first("_before").over(running(series_window(day, order))))
    flat, stop_flat = _first_breach(False, day, order, fee_rate, limit)
    holding, stop_holding = _first_breach(True, day, order, fee_rate, limit)
    for one, other in zip(flat, holding, strict=True):
        rows = rows.withColumns(one | other)

    # A day's map either fixes the position at its end, keeps the one at its start or swaps it.
    ends_day = F.coalesce(F.lead("day").over(w) != F.col("day"), F.lit(True))
    fixed = F.when(ends_day & (F.col("_end_0") == F.col("_end_1")), F.col("_end_0"))
    swaps = (ends_day & F.col("_end_0") & ~F.col("_end_1")).cast("int")
    rows = rows.withColumns({"_fixed": fixed, "_swaps": F.sum(swaps).over(running(w))})
    since = F.struct(F.col("_fixed").alias("held"), F.col("_swaps").alias("swaps"))
    rows = rows.withColumns(
        {"_since": _last(F.when(F.col("_fixed").isNotNull(), since), running(w, -1)), "_so_far": F.lag("_swaps").over(w)}
    )
    swapped = (F.coalesce("_so_far", F.lit(0)) - F.coalesce(F.col("_since.swaps"), F.lit(0))) % 2 == 1
    start = F.coalesce(F.col("_since.held"), F.lit(False)) != swapped
    # What stands before a day's first row holds for the whole day.
    rows = rows.withColumn("_start", F.first(start).over(running(series_window(day, order))))
    rows = rows.withColumn("breach_time", F.when(F.col("_start"), F.col(stop_holding)).otherwise(F.col(stop_flat)))
    late = F.col("_enter") & _after(order, "breach_time")
    limited = F.col("signal_long") & ~late
    kept = [limited.alias(c) if c == "signal_long" else F.col(c) for c in sig.columns]
    return rows.select(*kept, "day", "breach_time", late.alias("blocked"))


__all__ = ["limit_daily_loss"]
