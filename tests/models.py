"""Brute-force sequential models, written from the rules the jobs implement.

These walk each series row by row in plain pandas/Python, so they are an
independent check on the window-function closed forms used by the library.
Only for small test inputs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

KEYS = ["symbol", "interval"]


def dedup_bars(klines: pd.DataFrame) -> pd.DataFrame:
    """One row per (symbol, interval, open_time): latest landed_at, then largest page_id."""
    k = klines.sort_values(["symbol", "interval", "open_time", "landed_at", "page_id"])
    k = k.drop_duplicates(["symbol", "interval", "open_time"], keep="last").copy()
    for c in ["open", "high", "low", "close", "volume"]:
        k[c] = k[c].astype("float64")
    k["open_time"] = pd.to_datetime(k["open_time"], unit="ms")
    return k[KEYS + ["open_time", "open", "high", "low", "close", "volume"]].reset_index(drop=True)


def rolling_mean(x: pd.Series, n: int) -> pd.Series:
    vals = x.to_numpy(dtype="float64")
    out = np.full(len(vals), np.nan)
    for i in range(n - 1, len(vals)):
        win = vals[i - n + 1 : i + 1]
        if np.isnan(win).any():
            continue
        if (win == win[0]).all():
            out[i] = win[0]
        else:
            out[i] = math.fsum(win) / n
    return pd.Series(out, index=x.index)


def ewm(x: pd.Series, alpha: float) -> pd.Series:
    """The recurrence with NULL gaps, exactly as documented."""
    out = []
    y = None
    w = 1.0
    for v in x.to_numpy(dtype="float64"):
        if y is None:
            if not np.isnan(v):
                y = v
                w = 1.0
            out.append(np.nan if y is None else y)
            continue
        w *= 1 - alpha
        if not np.isnan(v):
            if y != v:
                y = (w * y + alpha * v) / (w + alpha)
            w = 1.0
        out.append(y)
    return pd.Series(out, index=x.index)


def cross(fast: pd.Series, slow: pd.Series) -> tuple[pd.Series, pd.Series]:
    d = fast - slow
    p = d.shift(1)
    long = ((p <= 0) & (d > 0)).fillna(False)
    exit_ = ((p >= 0) & (d < 0)).fillna(False)
    return long.astype(bool), exit_.astype(bool)


def walk(g: pd.DataFrame, e0: float = 10_000.0, f: float = 0.001, extra: pd.Series | None = None):
    """The bar-by-bar long-only account: equity rows, trades and fills."""
    g = g.reset_index(drop=True)
    cash, qty = e0, 0.0
    entry_px = entry_t = entry_cash = None
    curve, trades, fills = [], [], []
    for i in range(len(g) - 1):
        r = g.iloc[i]
        nxt = r["next_open"]
        ok = not (pd.isna(nxt) or nxt <= 0)
        if extra is not None:
            ok = ok and bool(extra.iloc[i])
        if ok:
            if qty > 0 and r["signal_exit"]:
                proceeds = qty * nxt * (1 - f)
                trades.append(
                    dict(entry_time=entry_t, exit_time=r["open_time"], entry_price=entry_px, exit_price=nxt,
                         pnl=proceeds, ret=nxt * (1 - f) / (entry_px * (1 + f)) - 1, profit=proceeds - entry_cash)
                )
                fills.append(dict(open_time=r["open_time"], side="SELL", price=nxt, qty=qty,
                                  fee=qty * nxt * f, cash_after=proceeds))
                cash, qty = proceeds, 0.0
            if qty == 0 and r["signal_long"]:
                qty = cash / (nxt * (1 + f))
                entry_px, entry_t, entry_cash = nxt, r["open_time"], cash
                fills.append(dict(open_time=r["open_time"], side="BUY", price=nxt, qty=qty,
                                  fee=qty * nxt * f, cash_after=0.0))
                cash = 0.0
        curve.append(dict(open_time=r["open_time"], equity=cash + qty * r["close"]))
    return pd.DataFrame(curve), pd.DataFrame(trades), pd.DataFrame(fills)


def stats(curve: pd.DataFrame, n_trades: int, e0: float = 10_000.0) -> dict:
    eq = curve["equity"]
    ret = eq.pct_change().fillna(0.0)
    sd = ret.std(ddof=0)
    return dict(
        initial_equity=e0,
        final_equity=float(eq.iloc[-1]),
        total_return=float(eq.iloc[-1] / e0 - 1),
        max_drawdown=float((eq / eq.cummax() - 1).min()),
        sharpe_approx=float(ret.mean() / sd * math.sqrt(6048)) if sd > 0 else 0.0,
        num_trades=n_trades,
    )


def sma_signals(g: pd.DataFrame, fast: int, slow: int) -> pd.DataFrame:
    g = g.sort_values("open_time").reset_index(drop=True).copy()
    g["sma_fast"] = rolling_mean(g["close"], fast)
    g["sma_slow"] = rolling_mean(g["close"], slow)
    # exact comparison of the two means
    from fractions import Fraction

    def exact_sign(i):
        if i < slow - 1 or pd.isna(g.loc[i, "sma_fast"]) or pd.isna(g.loc[i, "sma_slow"]):
            return np.nan
        sf = sum(Fraction(repr(v)) for v in g.loc[i - fast + 1 : i, "close"]) / fast
        ss = sum(Fraction(repr(v)) for v in g.loc[i - slow + 1 : i, "close"]) / slow
        return float((sf > ss) - (sf < ss))

    d = pd.Series([exact_sign(i) for i in range(len(g))], dtype="float64")
    p = d.shift(1)
    g["signal_long"] = ((p <= 0) & (d > 0)).fillna(False).astype(bool)
    g["signal_exit"] = ((p >= 0) & (d < 0)).fillna(False).astype(bool)
    g["next_open"] = g["open"].shift(-1)
    return g


def ema_signals(g: pd.DataFrame, fast: int, slow: int) -> pd.DataFrame:
    g = g.sort_values("open_time").reset_index(drop=True).copy()
    g["ema_fast"] = ewm(g["close"], 2 / (fast + 1))
    g["ema_slow"] = ewm(g["close"], 2 / (slow + 1))
    g["signal_long"], g["signal_exit"] = cross(g["ema_fast"], g["ema_slow"])
    g["next_open"] = g["open"].shift(-1)
    return g


def alligator_signals(g: pd.DataFrame) -> pd.DataFrame:
    g = g.sort_values("open_time").reset_index(drop=True).copy()
    m = (g["high"] + g["low"]) / 2
    g["jaw"] = ewm(m, 1 / 13).shift(8)
    g["teeth"] = ewm(m, 1 / 8).shift(5)
    g["lips"] = ewm(m, 1 / 5).shift(3)
    jaw, teeth, lips, close = g["jaw"], g["teeth"], g["lips"], g["close"]
    up = (lips > teeth) & (teeth > jaw)
    down = (lips < teeth) & (teeth < jaw)
    up_s = (lips > lips.shift()) & (teeth > teeth.shift()) & (jaw > jaw.shift())
    down_s = (lips < lips.shift()) & (teeth < teeth.shift()) & (jaw < jaw.shift())
    g["long_entry"] = up & up_s & (close > lips) & ~up.shift(1, fill_value=False)
    g["short_entry"] = down & down_s & (close < lips) & ~down.shift(1, fill_value=False)
    g["long_exit"] = (close < jaw) | (lips <= teeth)
    g["short_exit"] = (close > jaw) | (lips >= teeth)
    pos, cur = [], 0
    for le, se, lx, sx in zip(g["long_entry"], g["short_entry"], g["long_exit"], g["short_exit"]):
        if cur == 0:
            cur = 1 if le else (-1 if se else 0)
        elif cur == 1 and lx:
            cur = 0
        elif cur == -1 and sx:
            cur = 0
        pos.append(cur)
    g["position"] = pos
    g["signal_long"] = g["long_entry"]
    g["signal_exit"] = g["long_exit"]
    g["next_open"] = g["open"].shift(-1)
    return g


def evaluate(bars: pd.DataFrame, strategy: str, fast=10, slow=50, e0=10_000.0, f=0.001):
    """Statistics, curves and trades per series, from the sequential model."""
    out_stats, curves, trades, fills = [], [], [], []
    b = bars[bars["close"].notna()]
    for (s, i), g in b.groupby(KEYS, sort=True):
        if len(g) < 2:
            continue
        if strategy == "sma":
            sig = sma_signals(g, fast, slow)
            extra = None
        elif strategy == "ema":
            sig = ema_signals(g, fast, slow)
            extra = None
        else:
            sig = alligator_signals(g)
            extra = sig["jaw"].notna() & sig["teeth"].notna() & sig["lips"].notna()
        c, t, fl = walk(sig, e0, f, extra)
        out_stats.append(dict(symbol=s, interval=i, **stats(c, len(t), e0)))
        for df, acc in ((c, curves), (t, trades), (fl, fills)):
            if len(df):
                df = df.copy()
                df["symbol"], df["interval"] = s, i
                acc.append(df)
    cat = lambda xs: pd.concat(xs, ignore_index=True) if xs else pd.DataFrame()
    return pd.DataFrame(out_stats), cat(curves), cat(trades), cat(fills)
