"""The daily loss limit, trade excursions and flags of forming bars against row-by-row models."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

import models
from sparkbars.operators import backtest as bt
from sparkbars.operators.daily_limit import limit_daily_loss
from sparkbars.plans import live_jobs, strategy_jobs
from sparkbars.plans.common import table
from sparkbars.sources.snapshots import closed_bars


def limited_account(rows: pd.DataFrame, limit: float, fee: float = 0.001):
    """Equity of each row but the last, days with a breach and purchases prevented, one row after the other."""
    cash, qty, last, day, opening, stopped = 10_000.0, 0.0, None, None, None, False
    equity, breaches, blocked = [], 0, 0
    for r in rows.iloc[:-1].itertuples():
        if r.open_time.date() != day:
            day, opening, stopped = r.open_time.date(), last, False
        if r.next_open > 0:
            if qty and r.signal_exit:
                cash, qty = qty * r.next_open * (1 - fee), 0.0
            if not qty and r.signal_long:
                if stopped:
                    blocked += 1
                else:
                    cash, qty = 0.0, cash / (r.next_open * (1 + fee))
        last = cash + qty * r.close
        equity.append(last)
        opening = last if opening is None else opening
        if not stopped and last / opening - 1 <= -limit:
            stopped, breaches = True, breaches + 1
    return equity, breaches, blocked


def test_limited_flags_take_one_sort_of_the_bars(spark, capsys):
    row = "'S' symbol, '1h' interval, timestamp_seconds(id * 3600) open_time, 1D close, 1D next_open, id % 3 = 0 signal_long, id % 3 = 1 signal_exit"
    limit_daily_loss(spark.range(9).selectExpr(*row.split(", "))).explain()
    assert capsys.readouterr().out.count(" Sort [") == 1


def test_limited_account_equals_a_walk_row_by_row(spark):
    rng = np.random.default_rng(5)
    parts = []
    for i in range(40):  # made-up prices that swing enough to breach often
        n = int(rng.integers(2, 120))
        price = 100 * np.exp(np.cumsum(rng.normal(0, 0.02, n + 1)))
        flag = rng.random(n)
        parts.append(pd.DataFrame({
            "symbol": f"S{i}", "interval": "4h", "open_time": pd.date_range("2024-01-01 08:00", periods=n, freq="4h"),
            "close": price[1:], "next_open": [*price[1:-1] * 1.001, None], "signal_long": flag < 0.4, "signal_exit": flag > 0.6,
        }))
    rows = pd.concat(parts, ignore_index=True)
    ledger = bt.simulate_long_only(limit_daily_loss(spark.createDataFrame(rows), 0.03)).toPandas()
    total = 0
    for symbol, g in ledger.groupby("symbol"):
        g = g.sort_values("open_time")
        equity, breaches, blocked = limited_account(rows[rows.symbol == symbol], 0.03)
        assert g[g.walked].equity.tolist() == pytest.approx(equity, rel=1e-9)
        assert (g.open_time == g.breach_time).sum() == breaches
        assert (g.blocked & ~g.held).sum() == blocked
        total += blocked
    assert total > 20


def test_days_of_one_bar_and_no_limit_change_nothing(spark, odd_dir):
    plain = strategy_jobs.evaluate_strategy(spark, odd_dir).toPandas().set_index(["symbol", "interval", "strategy"]).sort_index()
    free = strategy_jobs.daily_limit_evaluation(spark, odd_dir, limit=2.0).toPandas()
    assert not free[["breached_days", "blocked_entries"]].any(axis=None)
    free = free.set_index(["symbol", "interval", "strategy"]).sort_index()
    pd.testing.assert_frame_equal(free[plain.columns], plain)


def test_excursions_equal_a_look_at_the_bars_of_each_trade(spark, odd_dir):
    bars = models.dedup_bars(pd.read_parquet(os.path.join(odd_dir, "klines.parquet")))
    bars = bars[bars.close.notna()]
    found = strategy_jobs.trade_excursions(spark, odd_dir).toPandas()
    trades = strategy_jobs.trade_ledger(spark, odd_dir)
    assert (found.strategy == "sma").sum() == trades.count()
    assert set(found.strategy) == {"sma", "ema", "alligator"}
    for t in found.itertuples():
        held = bars[(bars.symbol == t.symbol) & (bars.interval == t.interval) & (bars.open_time > t.entry_time) & (bars.open_time <= t.exit_time)]
        assert t.held_bars == len(held)
        assert (t.best_price, t.worst_price) == (held.high.max(), held.low.min())
        if t.atr_14 > 0:
            assert t.best_atr == pytest.approx((t.best_price - t.entry_price) / t.atr_14)


def test_forming_bars_are_judged_by_their_own_close(spark, data_dir):
    found = live_jobs.signal_repaint(spark, data_dir).toPandas()
    bars = closed_bars(table(spark, data_dir, "bar_snapshots")).select("symbol", "ts", "open", "close").toPandas()
    assert len(found) and not found.duplicated(["snapshot_id", "ts"]).any()
    assert not found[found.seen_close == found.final_close].repainted.fillna(False).any()
    for r in found.head(60).itertuples():
        before = bars[(bars.symbol == r.symbol) & (bars.ts < r.ts)].sort_values("ts").tail(60)
        now = pd.DataFrame({"open_time": [r.ts], "open": [r.seen_close], "close": [r.seen_close]})
        rows = pd.concat([before.rename(columns={"ts": "open_time"}), now], ignore_index=True)
        flags = models.sma_signals(rows, 20, 50).iloc[-1]
        assert (r.seen_long, r.seen_exit) == (flags.signal_long, flags.signal_exit)
