"""Per-symbol incremental state for live signals and positions.

The stream keeps, per symbol, only what the next bar needs: the time of the
last processed bar, the last ``slow - 1`` closes, the last 13 true ranges, the
previous close and crossover sign, and the open position. Averages are
computed exactly as the batch operators do (decimal sums of the closes,
exactly the close for flat windows, left-to-right sums of true ranges), so
the stream equals a batch run over the same closed bars.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

from sparkbars.operators.brackets import BracketState, step

PLACES = Decimal("1e-14")


def price_decimal(x: float) -> Decimal:
    """A price as the exact 14-decimal value the batch operators sum."""
    return Decimal(repr(float(x))).quantize(PLACES, rounding=ROUND_HALF_UP)


def window_mean(closes: list[float], n: int) -> tuple[float | None, Decimal | None]:
    """Mean of the last n closes and their exact sum; (None, None) before n closes."""
    if len(closes) < n:
        return None, None
    win = closes[-n:]
    total = sum((price_decimal(c) for c in win), Decimal(0))
    if all(c == win[-1] for c in win):
        return win[-1], total
    return float(total) / n, total


def cross_sign(sum_fast: Decimal | None, sum_slow: Decimal | None, fast: int, slow: int) -> int | None:
    if sum_fast is None or sum_slow is None:
        return None
    d = sum_fast * slow - sum_slow * fast
    return (d > 0) - (d < 0)


def true_range(high: float, low: float, prev_close: float | None) -> float | None:
    terms = [high - low]
    if prev_close is not None:
        terms += [abs(high - prev_close), abs(low - prev_close)]
    terms = [t for t in terms if t is not None and not math.isnan(t)]
    return max(terms) if terms else None


def mean_of_last(values: list[float | None], n: int) -> float | None:
    """Plain mean of the last n values, added oldest first; None unless all n exist."""
    if len(values) < n:
        return None
    win = values[-n:]
    if any(v is None for v in win):
        return None
    total = win[0]
    for v in win[1:]:
        total = total + v
    return total / float(n)


class SignalState:
    """Crossover state of one symbol, optionally with ATR brackets."""

    def __init__(self, fast: int, slow: int, atr_n: int = 14, saved: dict | None = None):
        self.fast, self.slow, self.atr_n = fast, slow, atr_n
        saved = saved or {}
        self.last_ts = saved.get("last_ts")
        self.closes = list(saved.get("closes") or [])
        self.ranges = list(saved.get("ranges") or [])
        self.prev_sign = saved.get("prev_sign")
        pos = saved.get("position")
        self.position = BracketState(**pos) if pos else BracketState()

    def to_saved(self) -> dict:
        return {
            "last_ts": self.last_ts,
            "closes": self.closes[-(self.slow - 1):] if self.slow > 1 else [],
            "ranges": self.ranges[-(self.atr_n - 1):] if self.atr_n > 1 else [],
            "prev_sign": self.prev_sign,
            "position": vars(self.position).copy(),
        }

    def push(self, ts, high: float, low: float, close: float) -> dict:
        """Process the next closed bar; returns its indicator values and flags."""
        prev_close = self.closes[-1] if self.closes else None
        self.closes.append(close)
        self.ranges.append(true_range(high, low, prev_close))
        mf, sf = window_mean(self.closes, self.fast)
        ms, ss = window_mean(self.closes, self.slow)
        sign = cross_sign(sf, ss, self.fast, self.slow)
        prev = self.prev_sign
        long = prev is not None and sign is not None and prev <= 0 and sign > 0
        exit_ = prev is not None and sign is not None and prev >= 0 and sign < 0
        self.prev_sign = sign
        self.last_ts = ts
        keep = max(self.slow, self.atr_n) + 1
        self.closes = self.closes[-keep:]
        self.ranges = self.ranges[-keep:]
        return {
            "sma_fast": mf,
            "sma_slow": ms,
            "signal_long": long,
            "signal_exit": exit_,
            "atr": mean_of_last(self.ranges, self.atr_n),
        }

    def trade(self, ts, close: float, signal_long: bool, signal_exit: bool, atr, notional: float,
              stop_mult: float = 1.0, target_mult: float = 2.0):
        """Apply the bracket rule to the bar; returns the event, if any."""
        self.position, event = step(self.position, ts, close, signal_long, signal_exit, atr, notional,
                                    stop_mult, target_mult, False)
        return event
