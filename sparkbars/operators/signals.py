"""Entry and exit flags derived from indicators.

A comparison with a missing value is false and flags are never NULL. Every
strategy yields the common columns ``signal_long``, ``signal_exit`` and
``next_open`` (the fill price: the next bar's open).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars import SERIES_KEYS, TIME_COL
from sparkbars.functions.columns import price_decimal, running, series_window
from sparkbars.operators.blocks import in_blocks
from sparkbars.operators.indicators import (
    PERIOD_DECIMAL,
    add_alligator_lines,
    add_breakout_levels,
    add_ema,
    add_exact_sums,
    add_rsi,
    add_vwap,
    mean_from_sum,
)

STRATEGIES = ("sma", "ema", "alligator")


def check_periods(fast: int, slow: int) -> None:
    """Crossover periods must satisfy 1 <= fast < slow."""
    if fast is None or slow is None or int(fast) < 1 or int(fast) >= int(slow):
        raise ValueError(f"fast must be at least 1 and below slow, got fast={fast}, slow={slow}")


def check_strategy(name: str) -> str:
    """Normalised strategy name; unknown names raise before any job starts."""
    key = (name or "").strip().lower()
    if key not in STRATEGIES:
        raise ValueError(f"unknown strategy {name!r}; expected one of {STRATEGIES}")
    return key


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def cross_flags(diff_now: Column, diff_prev: Column) -> dict[str, Column]:
    """Crossover flags from the sign of fast - slow now and on the previous row.

    Long: fast <= slow before and fast > slow now. Exit: fast >= slow before
    and fast < slow now. Missing values make both false.
    """
    return {
        "signal_long": _false_if_null((diff_prev <= 0) & (diff_now > 0)),
        "signal_exit": _false_if_null((diff_prev >= 0) & (diff_now < 0)),
    }


def exact_cross_sign(fast: int, slow: int, prefix: str = "_sum") -> Column:
    """Sign of mean_fast - mean_slow, exactly, from decimal window sums.

    ``sum_fast * slow - sum_slow * fast`` has the sign of the difference of the
    means and is computed without rounding, so equal means compare equal.
    """
    sf, ss = F.col(f"{prefix}{fast}"), F.col(f"{prefix}{slow}")
    d = sf * F.lit(slow).cast(PERIOD_DECIMAL) - ss * F.lit(fast).cast(PERIOD_DECIMAL)
    return F.signum(d)


def sma_cross(
    df: DataFrame,
    fast: int = 10,
    slow: int = 50,
    col: str = "close",
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
) -> DataFrame:
    """SMA crossover: ``sma_fast``, ``sma_slow``, flags and ``next_open``."""
    check_periods(fast, slow)
    w = series_window(keys, order)
    summed = add_exact_sums(df, col, [fast, slow], keys, order)
    staged = summed.withColumns(
        {
            "sma_fast": mean_from_sum(col, fast),
            "sma_slow": mean_from_sum(col, slow),
            "_d": exact_cross_sign(fast, slow),
            "next_open": F.lead("open").over(w),
        }
    )
    flags = cross_flags(F.col("_d"), F.lag("_d").over(w))
    return staged.withColumns(flags).drop(
        "_d", f"_sum{fast}", f"_sum{slow}", f"_sum{fast}_flat", f"_sum{slow}_flat"
    )


def ema_cross(
    df: DataFrame,
    fast: int = 10,
    slow: int = 50,
    col: str = "close",
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
) -> DataFrame:
    """EMA crossover: ``ema_fast``, ``ema_slow``, flags and ``next_open``.

    Both averages start at the first close, so row 1 signals whenever its
    close differs from row 0's.
    """
    check_periods(fast, slow)
    smoothed = add_ema(df, [fast, slow], col=col, keys=keys, order=order, out="_ema{n}")
    w = series_window(keys, order)
    staged = smoothed.withColumns(
        {
            "ema_fast": F.col(f"_ema{fast}"),
            "ema_slow": F.col(f"_ema{slow}"),
            "next_open": F.lead("open").over(w),
        }
    ).withColumn("_d", F.col("ema_fast") - F.col("ema_slow"))
    flags = cross_flags(F.col("_d"), F.lag("_d").over(w))
    return staged.withColumns(flags).drop("_d", f"_ema{fast}", f"_ema{slow}")


def alligator_regime(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL) -> DataFrame:
    """Trend (line order) and slope (all three rising or falling) flags; strict."""
    lined = df if "jaw" in df.columns else add_alligator_lines(df, keys, order)
    w = series_window(keys, order)
    jaw, teeth, lips = F.col("jaw"), F.col("teeth"), F.col("lips")
    rising = [F.col(c) > F.lag(c).over(w) for c in ("lips", "teeth", "jaw")]
    falling = [F.col(c) < F.lag(c).over(w) for c in ("lips", "teeth", "jaw")]
    return lined.withColumns(
        {
            "up_trend": _false_if_null((lips > teeth) & (teeth > jaw)),
            "down_trend": _false_if_null((lips < teeth) & (teeth < jaw)),
            "up_slope": _false_if_null(rising[0] & rising[1] & rising[2]),
            "down_slope": _false_if_null(falling[0] & falling[1] & falling[2]),
        }
    )


def alligator_flags(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL) -> DataFrame:
    """Entries on the first bar of a new trend; exits for as long as the condition holds."""
    regime = alligator_regime(df, keys, order)
    w = series_window(keys, order)
    close, jaw, teeth, lips = F.col("close"), F.col("jaw"), F.col("teeth"), F.col("lips")
    was_up = F.coalesce(F.lag("up_trend").over(w), F.lit(False))
    was_down = F.coalesce(F.lag("down_trend").over(w), F.lit(False))
    return regime.withColumns(
        {
            "long_entry": _false_if_null(F.col("up_trend") & F.col("up_slope") & (close > lips) & ~was_up),
            "short_entry": _false_if_null(F.col("down_trend") & F.col("down_slope") & (close < lips) & ~was_down),
            "long_exit": _false_if_null(close < jaw) | _false_if_null(lips <= teeth),
            "short_exit": _false_if_null(close > jaw) | _false_if_null(lips >= teeth),
        }
    )


def alligator_position(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL) -> DataFrame:
    """Long (1), flat (0) or short (-1) after each bar, one side at a time.

    Sequential rule: flat takes a long entry, else a short entry; an open side
    closes on its own exit; no reversal within a bar. Closed form in windows:
    ``raw`` is the long latch minus the short latch. An entry against the sign
    of the previous ``raw`` (a flip) only closes the open side, so the
    position is ``raw`` when the number of flips since the last plain entry is
    even, and flat when it is odd. This relies on every entry implying the
    other side's exit and excluding its own, which the Alligator flags do.
    """
    flagged = df if "long_entry" in df.columns else alligator_flags(df, keys, order)
    w = series_window(keys, order)
    run = running(w)
    long_latch = F.coalesce(
        F.last(F.when(F.col("long_entry"), 1).when(F.col("long_exit"), 0), ignorenulls=True).over(run), F.lit(0)
    )
    short_latch = F.coalesce(
        F.last(F.when(F.col("short_entry"), 1).when(F.col("short_exit"), 0), ignorenulls=True).over(run), F.lit(0)
    )
    staged = flagged.withColumn("_raw", long_latch - short_latch)
    prev_raw = F.coalesce(F.lag("_raw").over(w), F.lit(0))
    entry = F.col("long_entry") | F.col("short_entry")
    flip = (F.col("long_entry") & (prev_raw < 0)) | (F.col("short_entry") & (prev_raw > 0))
    staged = staged.withColumns({"_flip": flip, "_plain": entry & ~flip})
    staged = staged.withColumn("_flips", F.sum(F.col("_flip").cast("int")).over(run))
    staged = staged.withColumn(
        "_base", F.coalesce(F.last(F.when(F.col("_plain"), F.col("_flips")), ignorenulls=True).over(run), F.lit(0))
    )
    odd = ((F.col("_flips") - F.col("_base")) % 2) == 1
    return staged.withColumn("position", F.when(odd, 0).otherwise(F.col("_raw")).cast("int")).drop(
        "_raw", "_flip", "_plain", "_flips", "_base"
    )


def strategy_signals(
    df: DataFrame,
    strategy: str,
    fast: int | None = None,
    slow: int | None = None,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
) -> DataFrame:
    """The common signal columns for a named strategy.

    ``sma`` and ``ema`` use the crossover with `fast`/`slow` (default 10/50);
    ``alligator`` maps ``long_entry``/``long_exit`` onto ``signal_long``/
    ``signal_exit`` and adds ``tradable_extra`` (all three lines present).
    """
    name = check_strategy(strategy)
    if name == "alligator":
        w = series_window(keys, order)
        flagged = alligator_flags(df, keys, order)
        return flagged.withColumns(
            {
                "signal_long": F.col("long_entry"),
                "signal_exit": F.col("long_exit"),
                "next_open": F.lead("open").over(w),
                "tradable_extra": F.col("jaw").isNotNull() & F.col("teeth").isNotNull() & F.col("lips").isNotNull(),
            }
        )
    fast = 10 if fast is None else int(fast)
    slow = 50 if slow is None else int(slow)
    maker = sma_cross if name == "sma" else ema_cross
    return maker(df, fast, slow, keys=keys, order=order).withColumn("tradable_extra", F.lit(True))


# Two values that differ by less than this share are equal: only rounding sets them apart.
ROUNDING = 1e-12


def _with_next_open(df: DataFrame, long: Column, leave: Column, keys: Sequence[str], order: str) -> DataFrame:
    next_open = F.lead("open").over(series_window(keys, order))
    return df.withColumns({"signal_long": _false_if_null(long), "signal_exit": _false_if_null(leave), "next_open": next_open})


def breakout_signals(df: DataFrame, n: int = 20, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL) -> DataFrame:
    """Long when the close rises above the last `n` highs, exit when it falls below the last `n` lows."""
    return _with_next_open(add_breakout_levels(df, n, keys, order), F.col("breakout_up"), F.col("breakout_down"), keys, order)


def rsi_signals(
    df: DataFrame, n: int = 14, low: float = 30.0, high: float = 70.0, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL
) -> DataFrame:
    """Long while the relative strength index is below `low`, exit while it is above `high`."""
    rated = add_rsi(df, n, keys, order, out="rsi").withColumn("rsi", F.round("rsi", 9))
    return _with_next_open(rated, F.col("rsi") < low, F.col("rsi") > high, keys, order)


def bollinger_signals(
    df: DataFrame, n: int = 20, k: float = 2.0, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL
) -> DataFrame:
    """Long while the close is below the lower Bollinger band, exit while it is above the upper one.

    The close lies k deviations from the mean where ``(1 + k*k) * a*a = k*k * n * b``, a and b
    being the sums of its distances to the last n closes and of their squares. The distances
    are taken as decimals, so a close right on a band (4 equal highs among 20 closes, for
    k = 2) stays there.
    """
    w = series_window(keys, order)
    distances = [(price_decimal("close") - F.lag(price_decimal("close"), j).over(w)).cast("double") for j in range(1, n)]
    staged = df.withColumn("_apart", F.array(*distances))
    total = F.aggregate("_apart", F.lit(0.0), lambda a, b: a + b)  # NULL unless all closes are there
    squares = F.aggregate("_apart", F.lit(0.0), lambda a, b: a + b * b)
    staged = staged.withColumns({"_sum": total, "_squares": squares * (k * k * n)})
    outside = (1 + k * k) * F.col("_sum") * F.col("_sum") > F.col("_squares") * (1 + ROUNDING)
    return _with_next_open(staged, outside & (F.col("_sum") < 0), outside & (F.col("_sum") > 0), keys, order).drop("_apart", "_sum", "_squares")


def vwap_signals(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL) -> DataFrame:
    """Long while the close is above the day's volume-weighted price so far, exit while it is below."""
    priced = add_vwap(df, keys, order)
    above, below = (F.col("close") > F.col("vwap") * (1 + ROUNDING)), (F.col("close") < F.col("vwap") * (1 - ROUNDING))
    return _with_next_open(priced, above, below, keys, order)


def signals_in_blocks(
    df: DataFrame,
    strategy: str,
    fast: int | None = None,
    slow: int | None = None,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
) -> DataFrame:
    """:func:`strategy_signals`; where windows have a fixed length, many tasks share a long series."""
    name = check_strategy(strategy)
    if name != "sma":
        return strategy_signals(df, name, fast, slow, keys, order)
    slow = 50 if slow is None else int(slow)
    return in_blocks(df, lambda block, block_keys: strategy_signals(block, name, fast, slow, block_keys, order), slow, keys, order)


def last_closed(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL) -> DataFrame:
    """The second-to-last bar of each series: the newest one known to be closed."""
    w = series_window(keys, F.col(order).desc())
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 2).drop("_r")


__all__ = [
    "STRATEGIES",
    "alligator_flags",
    "alligator_position",
    "alligator_regime",
    "bollinger_signals",
    "breakout_signals",
    "check_periods",
    "check_strategy",
    "cross_flags",
    "ema_cross",
    "exact_cross_sign",
    "last_closed",
    "rsi_signals",
    "signals_in_blocks",
    "sma_cross",
    "strategy_signals",
    "vwap_signals",
]
