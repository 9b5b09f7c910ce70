"""Indicators over the rows of each series in time order.

Every frame counts rows, not time: gaps between bars are neither detected nor
filled. Windows are partitioned by the series keys and ordered by time, so all
indicators of one plan share a single exchange and a single sort.

Moving sums use exact decimal running sums and a lag, which costs O(1) per row
whatever the period (a sliding frame re-aggregates the whole frame per row).
The recursive averages (EMA, SMMA, RSI) run in one Arrow-batched pandas pass
over the sorted rows, since Spark SQL has no recursive window function.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkbars import SERIES_KEYS, TIME_COL
from sparkbars.functions.columns import PRICE_DECIMAL, price_decimal, running, series_window, utc_date

# Spark keeps all 14 decimals of a running sum's differences, and of a window's sum times a period.
SUM_DECIMAL = "decimal(37,14)"
WINDOW_DECIMAL = "decimal(29,14)"
PERIOD_DECIMAL = "decimal(7,0)"


def add_row_numbers(
    df: DataFrame, out: str = "row_no", keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL
) -> DataFrame:
    """0-based position of each bar in its series, whatever the time gaps."""
    w = series_window(keys, order)
    return df.withColumn(out, (F.row_number().over(w) - 1).cast("long"))


def add_bar_offsets(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL
) -> DataFrame:
    """Previous close, and the next bar's open and time (the fill price of a signal)."""
    w = series_window(keys, order)
    return df.withColumns(
        {
            "prev_close": F.lag("close").over(w),
            "next_open": F.lead("open").over(w),
            "next_open_time": F.lead(order).over(w),
        }
    )


def median_price(high: str = "high", low: str = "low") -> Column:
    """(high + low) / 2; NULL if either is NULL."""
    return (F.col(high) + F.col(low)) / 2.0


def add_exact_sums(
    df: DataFrame,
    col: str,
    periods: Iterable[int],
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
    prefix: str = "_sum",
) -> DataFrame:
    """Exact decimal sums of `col` over the last n rows, plus validity and flatness.

    Adds, for every n: ``{prefix}{n}`` (decimal sum of the last n values, NULL
    unless all n rows exist and hold a value) and ``{prefix}{n}_flat`` (true when
    those n values are all equal, so their mean is exactly the current value).
    """
    periods = sorted(set(int(n) for n in periods))
    w = series_window(keys, order)
    run = running(w)
    x = price_decimal(col)
    v = F.col(col)
    base = df.withColumns(
        {
            "_rn": F.row_number().over(w),
            "_cnt": F.count(v).over(run),
            "_cs": F.coalesce(F.sum(x).over(run), F.lit(0)).cast(SUM_DECIMAL),
            "_chg": v.isNull() | F.lag(v).over(w).isNull() | (v != F.lag(v).over(w)),
        }
    )
    base = base.withColumn("_last_chg", F.max(F.when(F.col("_chg"), F.col("_rn"))).over(run))
    zero = F.lit(0).cast(SUM_DECIMAL)
    cols = {}
    for n in periods:
        ok = (F.col("_cnt") - F.lag("_cnt", n, 0).over(w)) == n
        s = (F.col("_cs") - F.coalesce(F.lag("_cs", n).over(w), zero)).cast(WINDOW_DECIMAL)
        cols[f"{prefix}{n}"] = F.when(ok, s)
        cols[f"{prefix}{n}_flat"] = ok & ((F.col("_rn") - F.col("_last_chg")) >= n - 1)
    return base.withColumns(cols).drop("_rn", "_cnt", "_cs", "_chg", "_last_chg")


def mean_from_sum(col: str, n: int, prefix: str = "_sum") -> Column:
    """Mean of the last n values from :func:`add_exact_sums`.

    n equal values give exactly that value, so flat prices never show averages
    of different lengths apart.
    """
    s = F.col(f"{prefix}{n}")
    return F.when(s.isNotNull(), F.when(F.col(f"{prefix}{n}_flat"), F.col(col)).otherwise(s.cast("double") / n))


def add_sma(
    df: DataFrame,
    periods: Iterable[int],
    col: str = "close",
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
    out: str = "sma_{n}",
    keep_sums: bool = False,
) -> DataFrame:
    """Simple moving averages of `col` over the last n rows, for every n in `periods`.

    NULL unless all n rows exist and have a value.
    """
    periods = sorted(set(int(n) for n in periods))
    summed = add_exact_sums(df, col, periods, keys, order)
    result = summed.withColumns({out.format(n=n): mean_from_sum(col, n) for n in periods})
    if keep_sums:
        return result
    return result.drop(*[f"_sum{n}" for n in periods], *[f"_sum{n}_flat" for n in periods])


def carried_average(values: np.ndarray, alpha: float, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Averages of `values` that go on from `state`, and the state after them.

    The state is the last average, followed by as many NaN as inputs are missing since: it
    stands in front of the next values as if the average had started there.
    """
    given = np.concatenate([state, values])
    averages = pd.Series(given).ewm(alpha=alpha, adjust=False).mean().to_numpy()
    known = np.flatnonzero(~np.isnan(given))
    after = np.concatenate([averages[-1:], given[known[-1] + 1 :]]) if len(known) else given[:0]
    return averages[len(state) :], after


def _series_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Numbers of the rows at which another series than that of the row before begins."""
    codes = [batch[k].dictionary_encode(null_encoding="encode").indices.to_numpy() for k in keys]
    return np.flatnonzero(np.any([np.diff(c, prepend=-1) != 0 for c in codes], axis=0))


def _ewm_scan(keys: Sequence[str], specs: list[tuple[str, str, float | str]], fields: list[str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        series, states = None, {}
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = _series_starts(batch, keys)
            found = {out: np.empty(batch.num_rows) for _, out, _ in specs}
            inputs = {src: batch[src].cast(pa.float64()).to_numpy(zero_copy_only=False) for src, _, _ in specs}
            for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
                own = tuple(batch[k][start].as_py() for k in keys)
                if own != series:
                    series, states = own, {}
                for src, out, alpha in specs:
                    weight = batch[alpha][start].as_py() if isinstance(alpha, str) else alpha
                    found[out][start:end], states[out] = carried_average(inputs[src][start:end], weight, states.get(out, np.empty(0)))
            averages = [pa.array(values, from_pandas=True) for values in found.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *averages], names=fields)

    return scan


def add_ewm(
    df: DataFrame,
    specs: Sequence[tuple[str, str, float | str]],
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
) -> DataFrame:
    """Exponentially weighted averages ``(source, output, alpha)`` per series.

    The recurrence: rows before the first value are NULL, the first value
    starts the average, a NULL input repeats the previous average, after k NULLs
    the next input x gives ``(w*prev + alpha*x) / (w + alpha)`` with
    ``w = (1 - alpha)**(k + 1)``, and an input equal to the average leaves it
    exactly unchanged. `alpha` may name a column that is constant within a series.
    All outputs come from one pass.

    Rows stream through in time order, and each batch of them takes over the exact
    state of the one before it. So a series of any length needs little memory, and
    the result does not depend on how it is cut.
    """
    schema = T.StructType([*df.schema.fields, *(T.StructField(out, T.DoubleType()) for _, out, _ in specs)])
    ordered = df.repartition(*keys).sortWithinPartitions(*keys, order)
    return ordered.mapInArrow(_ewm_scan(keys, list(specs), schema.fieldNames()), schema)


def add_ema(
    df: DataFrame,
    spans: Iterable[int],
    col: str = "close",
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
    out: str = "ema_{n}",
) -> DataFrame:
    """EMAs with weight 2/(span+1), started at the first value with no warm-up."""
    specs = [(col, out.format(n=n), 2.0 / (n + 1.0)) for n in sorted(set(spans))]
    return add_ewm(df, specs, keys, order)


def add_smma(
    df: DataFrame,
    periods: Iterable[int],
    col: str = "median_price",
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
    out: str = "smma_{n}",
) -> DataFrame:
    """Smoothed moving averages: the EMA recurrence with weight 1/period."""
    specs = [(col, out.format(n=n), 1.0 / n) for n in periods]
    return add_ewm(df, specs, keys, order)


# The Alligator's three lines: (name, smoothing period, delay in bars).
ALLIGATOR_LINES = (("jaw", 13, 8), ("teeth", 8, 5), ("lips", 5, 3))


def add_alligator_lines(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL, keep_smma: bool = False
) -> DataFrame:
    """Jaw, teeth and lips: SMMAs of the median price, each taken from k rows earlier."""
    with_mid = df.withColumn("median_price", median_price())
    smoothed = add_smma(with_mid, [p for _, p, _ in ALLIGATOR_LINES], keys=keys, order=order)
    w = series_window(keys, order)
    lined = smoothed.withColumns({name: F.lag(f"smma_{p}", d).over(w) for name, p, d in ALLIGATOR_LINES})
    if keep_smma:
        return lined
    return lined.drop(*[f"smma_{p}" for _, p, _ in ALLIGATOR_LINES])


def add_true_range(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL) -> DataFrame:
    """Largest of high - low and the distances of high and low from the previous close.

    Only terms that are not NULL count; row 0 gives high - low.
    """
    w = series_window(keys, order)
    prev_close = F.lag("close").over(w)
    return df.withColumn(
        "true_range",
        F.greatest(
            F.col("high") - F.col("low"),
            F.abs(F.col("high") - prev_close),
            F.abs(F.col("low") - prev_close),
        ),
    )


def lag_sum(col: str, n: int, w) -> Column:
    """Sum of the current value and the n - 1 before it, added oldest first.

    NULL unless all n rows exist and hold a value. The fixed order of the
    additions makes the result reproducible to the last bit.
    """
    total = F.lag(col, n - 1).over(w) if n > 1 else F.col(col)
    for k in range(n - 2, -1, -1):
        total = total + (F.lag(col, k).over(w) if k > 0 else F.col(col))
    return total


def add_atr(
    df: DataFrame, n: int = 14, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL, out: str | None = None
) -> DataFrame:
    """Average true range: the plain mean of the last n true ranges (not Wilder smoothing)."""
    out = out or f"atr_{n}"
    with_tr = df if "true_range" in df.columns else add_true_range(df, keys, order)
    w = series_window(keys, order)
    return with_tr.withColumn(out, lag_sum("true_range", n, w) / float(n))


def add_bollinger(
    df: DataFrame,
    n: int = 20,
    k: float = 2.0,
    col: str = "close",
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
) -> DataFrame:
    """Mean of the last n closes plus and minus k population standard deviations."""
    with_mean = add_sma(df, [n], col=col, keys=keys, order=order, out="middle")
    w = series_window(keys, order)
    dev = None
    for j in range(n - 1, -1, -1):
        x = F.lag(col, j).over(w) if j > 0 else F.col(col)
        term = (x - F.col("middle")) * (x - F.col("middle"))
        dev = term if dev is None else dev + term
    sd = F.sqrt(dev / float(n))
    return with_mean.withColumn("_sd", F.when(F.col("middle").isNotNull(), sd)).withColumns(
        {"upper": F.col("middle") + k * F.col("_sd"), "lower": F.col("middle") - k * F.col("_sd")}
    ).drop("_sd")


def add_breakout_levels(
    df: DataFrame, n: int = 20, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL
) -> DataFrame:
    """Highest high and lowest low of the previous n bars, and breakouts of the close."""
    w = series_window(keys, order)
    prev = w.rowsBetween(-n, -1)
    full = (F.count("high").over(prev) == n) & (F.count("low").over(prev) == n)
    return df.withColumns(
        {
            "upper": F.when(full, F.max("high").over(prev)),
            "lower": F.when(full, F.min("low").over(prev)),
        }
    ).withColumns(
        {
            "breakout_up": F.coalesce(F.col("close") > F.col("upper"), F.lit(False)),
            "breakout_down": F.coalesce(F.col("close") < F.col("lower"), F.lit(False)),
        }
    )


def add_vwap(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL) -> DataFrame:
    """Volume-weighted typical price, accumulated within each UTC day of the series."""
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3.0
    usable = tp.isNotNull() & F.col("volume").isNotNull()
    day_w = running(series_window([*keys, "_day"], order))
    staged = df.withColumn("_day", utc_date(order))
    pv = F.sum(F.when(usable, tp * F.col("volume"))).over(day_w)
    vol = F.sum(F.when(usable, F.col("volume"))).over(day_w)
    return staged.withColumn("vwap", F.when(vol != 0, pv / vol)).drop("_day")


def add_rsi(
    df: DataFrame, n: int = 14, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL, out: str | None = None
) -> DataFrame:
    """Relative strength index from SMMA-smoothed gains and losses (weight 1/n)."""
    out = out or f"rsi_{n}"
    w = series_window(keys, order)
    d = F.col("close") - F.lag("close").over(w)
    staged = df.withColumns(
        {"_gain": F.greatest(d, F.lit(0.0)), "_loss": F.greatest(-d, F.lit(0.0))}
    ).withColumns(
        {
            "_gain": F.when(d.isNotNull(), F.col("_gain")),
            "_loss": F.when(d.isNotNull(), F.col("_loss")),
        }
    )
    smoothed = add_ewm(staged, [("_gain", "_avg_gain", 1.0 / n), ("_loss", "_avg_loss", 1.0 / n)], keys, order)
    g, l_ = F.col("_avg_gain"), F.col("_avg_loss")
    rsi = (
        F.when(g.isNull() | l_.isNull(), None)
        .when((l_ == 0) & (g == 0), None)
        .when(l_ == 0, F.lit(100.0))
        .otherwise(100.0 - 100.0 / (1.0 + g / l_))
    )
    return smoothed.withColumn(out, rsi).drop("_gain", "_loss", "_avg_gain", "_avg_loss")


__all__ = [
    "ALLIGATOR_LINES",
    "PERIOD_DECIMAL",
    "PRICE_DECIMAL",
    "SUM_DECIMAL",
    "WINDOW_DECIMAL",
    "add_alligator_lines",
    "add_atr",
    "add_bar_offsets",
    "add_bollinger",
    "add_breakout_levels",
    "add_ema",
    "add_ewm",
    "add_exact_sums",
    "add_row_numbers",
    "add_rsi",
    "add_sma",
    "add_smma",
    "add_true_range",
    "add_vwap",
    "lag_sum",
    "mean_from_sum",
    "median_price",
]
