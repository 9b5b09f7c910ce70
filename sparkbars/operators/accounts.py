"""Long-only accounts of many configurations side by side.

The rule is that of :func:`sparkbars.operators.backtest.simulate_long_only`. Bars pass in
time order, and each batch of them is worked out for all configurations at once, so a bar
is shuffled once and not once per configuration. A batch goes on from the accounts that the
one before it left, so a series of any length needs little memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sparkbars.operators.indicators import carried_average

STEP_ROWS = 250  # bars worked out at once; their accounts fit a processor's cache
OUT_ROWS = 200_000  # rows handed on at once
MISSING = 2  # in place of a sign that is not known

Report = Callable[[dict[str, np.ndarray], dict[str, np.ndarray]], dict[str, np.ndarray]]


def _moving_sums(low: np.ndarray, high: np.ndarray, known: np.ndarray, number: np.ndarray, rows: int, periods: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the last n closes at each of the last `rows` bars, for every n of `periods`: their lowest 64 bits, and their size.

    The bars have running totals of 128 bits (`low` and `high`), how many closes these hold
    (`known`), and their `number` in their series, from 1. The size is NaN unless all n closes are there.
    """
    at = np.arange(len(low) - rows, len(low))
    bits, size = np.empty((rows, len(periods)), "<u8"), np.empty((rows, len(periods)))
    for i, n in enumerate(periods):
        inside = number[at] > n
        before = np.where(inside, at - n, 0)
        less = np.where(inside, low[before], np.uint64(0))
        bits[:, i] = low[at] - less
        carried = high[at] - np.where(inside, high[before], 0) - (low[at] < less)
        complete = known[at] - np.where(inside, known[before], 0) == n
        size[:, i] = np.where(complete, carried * 2.0**64 + bits[:, i], np.nan)
    return bits, size


def _sum_signs(bits: np.ndarray, size: np.ndarray, configs: list[dict]) -> np.ndarray:
    """Sign of ``sum_fast * slow - sum_slow * fast`` per row and configuration; NaN where a sum is missing.

    A difference near 0 is exact in its lowest 64 bits, which wrap around; any other one is told by its size.
    """
    fi, si, fast, slow = (np.array([c[k] for c in configs], "<u8") for k in ("fi", "si", "fast", "slow"))
    wide = size[:, fi] * slow - size[:, si] * fast
    return np.sign(np.where(np.abs(wide) < 2.0**62, (bits[:, fi] * slow - bits[:, si] * fast).view("<i8"), wide))


class CrossingSigns:
    """Sign of each crossover configuration's fast average less its slow one, as bars pass by in time order.

    Averages of all `periods` (simple) and `spans` (exponential) are worked out here, so a bar
    carries one running total and no list of averages. `configs` lists those by SMA first.
    """

    def __init__(self, configs: list[dict], periods: list[int], spans: list[int]) -> None:
        self.sma, self.ema = ([c for c in configs if c["strategy"] == name] for name in ("sma", "ema"))
        self.periods, self.spans = periods, spans
        self.totals: list[np.ndarray] = []
        self.averages = [np.empty(0) for _ in spans]
        self.last = np.empty((0, len(self.sma) + len(self.ema)), "int8")

    def _simple(self, batch: pa.RecordBatch, number: np.ndarray) -> np.ndarray:
        total = batch["_total"]
        words = np.frombuffer(total.buffers()[1], "<u8").reshape(-1, 2)[total.offset : total.offset + len(total)]
        new = [words[:, 0], words[:, 1].view("<i8"), batch["_known"].to_numpy(), number]
        self.totals = [np.concatenate(both) for both in zip(self.totals, new, strict=True)] if self.totals else new
        signs = _sum_signs(*_moving_sums(*self.totals, len(number), self.periods), self.sma)
        self.totals = [values[-max(self.periods) :].copy() for values in self.totals]
        return signs

    def _exponential(self, batch: pa.RecordBatch, number: np.ndarray) -> np.ndarray:
        close = batch["close"].to_numpy(zero_copy_only=False)
        found = np.empty((len(close), len(self.spans)))
        cuts = np.unique([0, *np.flatnonzero(number == 1), len(close)])
        for start, end in zip(cuts, cuts[1:]):
            for i, span in enumerate(self.spans):
                state = np.empty(0) if number[start] == 1 else self.averages[i]
                found[start:end, i], self.averages[i] = carried_average(close[start:end], 2.0 / (span + 1.0), state)
        return np.sign(found[:, [c["fi"] for c in self.ema]] - found[:, [c["si"] for c in self.ema]])

    def step(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Signs at the bars of the next batch (rows), and at the bar before each; MISSING where they are not known."""
        number = batch["_number"].to_numpy()
        signs = [np.empty((len(number), 0))]
        if self.sma:
            signs.append(self._simple(batch, number))
        if self.ema:
            signs.append(self._exponential(batch, number))
        now = np.nan_to_num(np.concatenate(signs, axis=1), nan=MISSING).astype("int8")
        was = np.concatenate([self.last if len(self.last) else now[:1], now[:-1]])
        was[number == 1] = MISSING
        self.last = now[-1:]
        return now, was


def crossings(now: np.ndarray, was: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the fast average crosses the slow one upwards, and downwards."""
    return (now == 1) & ((was == 0) | (was == -1)), (now == -1) & ((was == 0) | (was == 1))


def add_crossings(bars: DataFrame, configs: list[dict], periods: list[int], spans: list[int]) -> DataFrame:
    """Adds ``_cross``, for the configuration at place ``_config`` of `configs`: 1 upwards, -1 downwards, else 0.

    `bars` is as for :func:`run_accounts`. Places behind the last crossover never cross.
    """
    schema = T.StructType([*bars.schema.fields, T.StructField("_cross", T.IntegerType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = CrossingSigns(configs, periods, spans)
        for batch in batches:
            if batch.num_rows:
                up, down = crossings(*signs.step(batch))
                never = np.zeros((len(up), len(configs) - up.shape[1]), "int32")
                every = np.concatenate([up.astype("int32") - down, never], axis=1)
                own = every[np.arange(len(up)), batch["_config"].to_numpy()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.int32())], names=schema.fieldNames())

    return bars.mapInArrow(scan, schema)


def opening(configs: int) -> dict[str, np.ndarray]:
    """The accounts before a series' first bar. NaN: nothing was bought, no equity is known yet."""
    state = {name: np.full(configs, np.nan) for name in ("entry", "paid", "equity", "peak")}
    return state | {"held": np.zeros(configs, bool), "growth": np.ones(configs), "entry_time": np.zeros(configs, "datetime64[us]")}


def _before(now: np.ndarray, start: np.ndarray) -> np.ndarray:
    return np.concatenate([start[None], now[:-1]])


def _last(marked: np.ndarray) -> np.ndarray:
    """Number of the last marked row up to each row, by column; -1 where there is none."""
    rows = np.arange(len(marked))[:, None]
    return np.maximum.accumulate(np.where(marked, rows, -1), axis=0)


def walk(enter: np.ndarray, leave: np.ndarray, bars: dict[str, np.ndarray], start: dict, equity: float, fee: float) -> dict[str, np.ndarray]:
    """Each account after each bar (rows: bars, columns: configurations), going on from `start`."""
    columns = np.arange(enter.shape[1])
    price, close = bars["next_open"][:, None], bars["close"][:, None]
    event = _last(enter | leave)
    held = np.where(event >= 0, enter[event, columns], start["held"])
    was = _before(held, start["held"])
    sell = was & leave
    bought = _last(enter & (~was | leave))
    entry = np.where(bought >= 0, bars["next_open"][bought], start["entry"])
    sold = _before(entry, start["entry"])
    factor = np.where(sell, price * (1.0 - fee) / (sold * (1.0 + fee)), 1.0)
    growth = np.multiply.accumulate(np.concatenate([start["growth"][None], factor]), axis=0)[1:]
    cash = equity * growth
    paid = np.where(bought >= 0, cash[bought, columns], start["paid"])
    worth = np.where(held, paid / (entry * (1.0 + fee)) * close, cash)
    times = np.where(bought >= 0, bars["time"][bought], start["entry_time"])
    peak = np.fmax.accumulate(np.concatenate([start["peak"][None], worth]), axis=0)[1:]
    return {
        "held": held, "sell": sell, "entry": entry, "factor": factor, "growth": growth, "cash": cash, "paid": paid,
        "equity": worth, "entry_time": times, "peak": peak,
    }


def run_accounts(
    bars: DataFrame, configs: list[dict], periods: list[int], spans: list[int], report: Report, fields: str, keep: Sequence[str], equity: float, fee: float
) -> DataFrame:
    """What `report` says about the accounts of all configurations.

    `bars` is sorted by series and time within its partitions, and has ``_time``, ``close``,
    ``next_open``, ``_number`` (in its series, from 1), ``_total`` and ``_known`` (sum and count of
    the closes so far), ``_flag`` (the Alligator's: 1 entry, -1 exit), ``_first`` (accounts start
    anew), ``_walked`` (accounts have this bar) and ``_part`` (a number; no report spans two).
    `periods` and `spans` are those of all simple and exponential averages. `configs` lists crossovers by SMA, then by EMA, then the Alligator's. `report` gets the
    accounts of some bars and those before them. It returns the columns `fields`, along with
    ``row`` and ``config``: the numbers of the bar, whose columns `keep` come along, and of the configuration.
    """
    schema = T.StructType([*bars.select(*keep).schema.fields, T.StructField("config_id", T.IntegerType()), *T.StructType.fromDDL(fields)])
    ids = np.array([c["config_id"] for c in configs], dtype="int32")
    others = sum(c["strategy"] == "alligator" for c in configs)
    names = T.StructType.fromDDL(fields).fieldNames()

    def rows(batch: pa.RecordBatch, found: list[dict]) -> pa.RecordBatch:
        joined = {name: np.concatenate([f[name] for f in found]) for name in ("row", "config", *names)}
        own = batch.select(list(keep)).take(pa.array(joined["row"]))
        told = [pa.array(joined[name], from_pandas=True) for name in names]
        told = [t.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(t.type) else t for t in told]
        return pa.RecordBatch.from_arrays([*own.columns, pa.array(ids[joined["config"]]), *told], names=schema.fieldNames())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, signs = opening(len(ids)), CrossingSigns(configs, periods, spans)
        for batch in batches:
            if not batch.num_rows:
                continue
            now, was = signs.step(batch)
            walked = batch["_walked"].to_numpy(zero_copy_only=False)
            now, was, batch = now[walked], was[walked], batch.filter(batch["_walked"])
            if not batch.num_rows:
                continue
            first, part, flag = (batch[c].to_numpy(zero_copy_only=False) for c in ("_first", "_part", "_flag"))
            values = {c: batch[c].to_numpy(zero_copy_only=False) for c in ("close", "next_open")}
            values["time"] = batch["_time"].to_numpy(zero_copy_only=False).astype("datetime64[us]")
            flags = np.repeat(flag[:, None], others, axis=1)
            fillable = (values["next_open"] > 0)[:, None]
            up, down = crossings(now, was)
            enter = fillable & np.concatenate([up, flags == 1], axis=1)
            leave = fillable & np.concatenate([down, flags == -1], axis=1)
            new = first | (np.diff(part, prepend=part[0]) != 0) | (np.arange(len(first)) % STEP_ROWS == 0)
            cuts = [*np.flatnonzero(new), len(first)]
            found, size = [], 0
            for begin, end in zip(cuts, cuts[1:]):
                if first[begin]:
                    state = opening(len(ids))
                some = slice(begin, end)
                with np.errstate(all="ignore"):
                    accounts = walk(enter[some], leave[some], {k: v[some] for k, v in values.items()}, state, equity, fee)
                    told = report(accounts, state)
                state = {name: accounts[name][-1] for name in state}
                found.append(told | {"row": told["row"] + begin})
                size += len(told["row"])
                if size >= OUT_ROWS:
                    yield rows(batch, found)
                    found, size = [], 0
            if size:
                yield rows(batch, found)

    return bars.mapInArrow(scan, schema)


def every_equity(accounts: dict[str, np.ndarray], before: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """A row per bar and configuration."""
    row, config = np.indices(accounts["equity"].shape).reshape(2, -1)
    return {"row": row, "config": config, "equity": accounts["equity"].ravel()}


def closed_trades(accounts: dict[str, np.ndarray], before: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """A row per sale; it brings in all the cash there is then."""
    row, config = np.nonzero(accounts["sell"])
    at = {name: _before(accounts[name], before[name])[row, config] for name in ("entry", "entry_time", "paid")}
    return {
        "row": row, "config": config, "entry_time": at["entry_time"], "entry_price": at["entry"], "pnl": accounts["cash"][row, config],
        "ret": accounts["factor"][row, config] - 1.0, "profit": accounts["cash"][row, config] - at["paid"],
    }


def summary(accounts: dict[str, np.ndarray], before: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """A row per configuration, with sums that add up over the bars of a series."""
    equity = accounts["equity"]
    earlier = _before(equity, before["equity"])
    # A series' first bar has no return yet, and none follows an equity of 0.
    returns = np.where((earlier != 0) & ~np.isnan(earlier), equity / earlier - 1.0, 0.0)
    falls = np.where(accounts["peak"] != 0, equity / accounts["peak"] - 1.0, np.nan)
    count = equity.shape[1]
    return {
        "row": np.full(count, len(equity) - 1), "config": np.arange(count), "rows": np.full(count, len(equity)),
        "total": returns.sum(axis=0), "squares": (returns * returns).sum(axis=0), "low": returns.min(axis=0), "high": returns.max(axis=0),
        "drawdown": np.fmin.reduce(falls, axis=0), "equity": equity[-1], "num_trades": accounts["sell"].sum(axis=0),
    }


EQUITY = "equity double"
TRADE = "entry_time timestamp, entry_price double, pnl double, ret double, profit double"
SUMMARY = "rows long, total double, squares double, low double, high double, drawdown double, equity double, num_trades long"

__all__ = ["EQUITY", "MISSING", "SUMMARY", "TRADE", "add_crossings", "closed_trades", "every_equity", "run_accounts", "summary"]
