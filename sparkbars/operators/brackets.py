"""Positions with fixed (or trailing) stop and target levels.

Which entry is taken depends on when the previous position was closed, and
the levels depend on that entry, so this path-dependent state has no closed
form in window functions. The transition is one small function shared by the
batch job and the streaming job (run per symbol with ``applyInPandasWithState``).
The batch job walks the sorted bars in one pass, and each batch of them goes on
from the position that the one before it left.

Rules, per bar in time order, priced at the bar's close: when flat, an entry
signal opens a long position with stop ``close - stop_mult*atr`` and target
``close + target_mult*atr`` (both NULL without an ATR). When holding, the bar
exits on the strategy's exit signal (reason ``signal``), else at or below the
stop (``stop``), else at or above the target (``target``). A bar that exits
does not enter. With ``trailing``, the stop of a held position rises to
``close - stop_mult*atr`` whenever that is higher.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkbars import SERIES_KEYS, TIME_COL
from sparkbars.functions.columns import series_window


@dataclass
class BracketState:
    active: bool = False
    entry_time: object = None
    entry_price: float | None = None
    qty: float | None = None
    stop_loss: float | None = None
    take_profit: float | None = None


def _is_num(v) -> bool:
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def exit_reason(price: float, exit_signal: bool, stop_loss, take_profit) -> str | None:
    """'signal' on an exit signal, else 'stop' at or below the stop, else
    'target' at or above the target, else None. Unset levels never trigger."""
    if exit_signal:
        return "signal"
    if _is_num(stop_loss) and price <= stop_loss:
        return "stop"
    if _is_num(take_profit) and price >= take_profit:
        return "target"
    return None


def step(
    state: BracketState,
    t,
    close: float,
    signal_long: bool,
    signal_exit: bool,
    atr: float | None,
    notional: float,
    stop_mult: float,
    target_mult: float,
    trailing: bool,
):
    """Apply one bar; returns (new state, event) with event None, ('BUY', ...) or ('SELL', ...)."""
    if not _is_num(close):
        return state, None
    has_atr = _is_num(atr)
    if not state.active:
        if signal_long:
            stop = close - stop_mult * atr if has_atr else None
            target = close + target_mult * atr if has_atr else None
            new = BracketState(True, t, close, notional / close, stop, target)
            return new, ("BUY", new)
        return state, None
    if trailing and has_atr and state.stop_loss is not None:
        state.stop_loss = max(state.stop_loss, close - stop_mult * atr)
    reason = exit_reason(close, bool(signal_exit), state.stop_loss, state.take_profit)
    if reason is not None:
        return BracketState(), ("SELL", state, reason)
    return state, None


TRADE_FIELDS = [
    ("entry_time", T.TimestampType()),
    ("exit_time", T.TimestampType()),
    ("entry_price", T.DoubleType()),
    ("exit_price", T.DoubleType()),
    ("qty", T.DoubleType()),
    ("stop_loss", T.DoubleType()),
    ("take_profit", T.DoubleType()),
    ("exit_reason", T.StringType()),
]


def _trades_scan(
    keys: list[str], order: str, levels: tuple[float, float, float, bool], still_open: bool
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The walk over sorted bars; `levels` are the last arguments of :func:`step`."""
    microseconds = pa.timestamp("us", "UTC")
    types = {T.TimestampType(): microseconds, T.DoubleType(): pa.float64(), T.StringType(): pa.string()}

    def listed(state: BracketState, t: int | None, close: float | None, reason: str | None) -> tuple:
        return state.entry_time, t, state.entry_price, close, state.qty, state.stop_loss, state.take_profit, reason

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, last = BracketState(), None  # the open position, and the keys of its series as arrays of one value
        for batch in batches:
            if not batch.num_rows:
                continue
            found: list[tuple] = []
            rows: list[int] = []  # of each trade's series in this batch; -1 is the series that was open before it
            times = batch[order].cast(microseconds).cast(pa.int64()).to_pylist()
            close, atr = (batch[c].cast(pa.float64()).to_numpy(zero_copy_only=False).tolist() for c in ("close", "atr"))
            enter, leave = (batch[c].fill_null(False).to_pylist() for c in ("signal_long", "signal_exit"))
            first = (batch["_number"].to_numpy() == 1).tolist()
            for i in range(batch.num_rows):
                if first[i]:
                    if still_open and state.active:
                        found.append(listed(state, None, None, None))
                        rows.append(i - 1)
                    state = BracketState()
                if not (state.active or enter[i]):
                    continue
                state, event = step(state, times[i], close[i], enter[i], leave[i], atr[i], *levels)
                if event is not None and event[0] == "SELL":
                    found.append(listed(event[1], times[i], close[i], event[2]))
                    rows.append(i)
            own = [batch[k] if last is None else pa.concat_arrays([value, batch[k]]) for k, value in zip(keys, last or keys)]
            yield trades(own, np.array(rows, "int64") + (last is not None), found)
            last = [batch[k][-1:] for k in keys]
        if still_open and state.active:
            yield trades(last, np.zeros(1, "int64"), [listed(state, None, None, None)])

    def trades(own: list[pa.Array], rows: np.ndarray, found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * len(TRADE_FIELDS)
        told = [pa.array(values, types[t]) for values, (_, t) in zip(columns, TRADE_FIELDS, strict=True)]
        return pa.RecordBatch.from_arrays([*(k.take(pa.array(rows)) for k in own), *told], names=[*keys, *(name for name, _ in TRADE_FIELDS)])

    return scan


def bracket_trades(
    sig: DataFrame,
    atr_col: str = "atr_14",
    notional: float = 100.0,
    stop_mult: float = 1.0,
    target_mult: float = 2.0,
    trailing: bool = False,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
    still_open: bool = False,
) -> DataFrame:
    """Closed trades of the bracket rule per series; with `still_open` also the one open at the end, without exit.

    `sig` needs ``close``, ``signal_long``, ``signal_exit`` and `atr_col`. Python holds one
    batch of narrow rows at a time, however long a series is.
    """
    keys = list(keys)
    narrow = sig.select(*keys, order, "close", "signal_long", "signal_exit", F.col(atr_col).alias("atr"))
    schema = T.StructType(
        [T.StructField(k, sig.schema[k].dataType) for k in keys] + [T.StructField(f, t) for f, t in TRADE_FIELDS]
    )
    # The window leaves the rows sorted by series and time, as the walk needs them.
    numbered = narrow.withColumn("_number", F.row_number().over(series_window(keys, order)))
    return numbered.mapInArrow(_trades_scan(keys, order, (notional, stop_mult, target_mult, trailing), still_open), schema)


def level_columns(close: Column, atr: Column, equity: float, risk: float, stop_mult: float, target_mult: float):
    """Position size and levels at an entry: qty = risk*equity/close, stop and target from the ATR."""
    return {
        "qty": (risk * equity) / close,
        "stop_loss": close - stop_mult * atr,
        "take_profit": close + target_mult * atr,
    }
