"""Luck of the best configuration, and live trading beside its strategy."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from sparkbars.operators import sweep as sw
from sparkbars.plans import live_jobs, sweep_jobs
from sparkbars.plans.common import tradable_bars

K = ["symbol", "interval"]


def standing_of_winners(curves: pd.DataFrame) -> tuple[int, float, float] | None:
    """The same test on plain arrays: one column of returns per configuration."""
    rets = curves.pivot(index="open_time", columns="config_id", values="ret").sort_index(axis=1).to_numpy()
    n, configs = rets.shape
    if n < 8 or configs < 2:
        return None
    block = np.arange(n) * 8 // n
    standings = []
    for half in combinations(range(8), 4):
        chosen = np.isin(block, half)
        scores = []
        for part in (rets[chosen], rets[~chosen]):
            equal = (part == part[0]).all(axis=0)
            scores.append(np.round(np.where(equal, 0, part.mean(axis=0) / np.where(equal, 1, part.std(axis=0))), 9))
        winner = scores[0].argmax()
        others = np.delete(scores[1], winner)
        standings.append(((others < scores[1][winner]).sum() + (others == scores[1][winner]).sum() / 2) / (configs - 1))
    return configs, np.mean(np.array(standings) < 0.5), np.mean(standings)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_overfit_report_equals_a_search_over_the_curves(spark, folder, request):
    path = request.getfixturevalue(folder)
    got = {(r.symbol, r.interval): r for r in sweep_jobs.selection_overfit_test(spark, path).collect()}
    # Rounded curves would part configurations that tie, so the plain search gets them as they are.
    ledger = sw.sweep_ledger(tradable_bars(spark, path), sweep_jobs.grid(spark, path))
    curves = ledger.filter("walked").select(*K, "config_id", "open_time", "equity").toPandas().sort_values("open_time")
    before = curves.groupby([*K, "config_id"])["equity"].shift()
    curves["ret"] = (curves["equity"] / before - 1).where(before > 0, 0.0)
    expected = {key: e for key, part in curves.groupby(K) if (e := standing_of_winners(part))}
    assert set(got) == set(expected) and got
    for key, values in expected.items():
        assert (got[key].configs, got[key].overfit_share, got[key].mean_standing) == pytest.approx(values)


def account(bars: pd.DataFrame) -> tuple[float, int]:
    """Return and sales of an account that walks flagged bars one by one."""
    cash, qty, sales, equity = 10_000.0, 0.0, 0, 10_000.0
    rows = bars.to_dict("records")
    for row, after in zip(rows, rows[1:], strict=False):
        price = after["open"]
        if price > 0:
            if qty and row["signal_exit"]:
                cash, qty, sales = qty * price * 0.999, 0.0, sales + 1
            if not qty and row["signal_long"]:
                cash, qty = 0.0, cash / (price * 1.001)
        equity = cash + qty * row["close"]
    return equity / 10_000 - 1, sales


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_live_trading_beside_strategy_and_holding(spark, folder, request):
    path = request.getfixturevalue(folder)
    got = {r.symbol: r for r in live_jobs.live_versus_backtest(spark, path).collect()}
    trades = live_jobs.live_trade_results(spark, path).toPandas().dropna(subset=["ret", "entry_time"])
    symbols = spark.createDataFrame([(s,) for s in trades["symbol"].unique()], "symbol string")
    prices = live_jobs.market_prices(spark, path, symbols).toPandas().sort_values("price_time")
    assert set(got) == set(trades["symbol"]) and got
    for symbol, part in trades.groupby("symbol"):
        r = got[symbol]
        start, end = part["entry_time"].min(), part["exit_time"].max()
        assert (r.live_trades, r.start_time, r.end_time) == (len(part), start, end)
        assert r.live_return == pytest.approx((1 + part["ret"]).prod() - 1)
        bars = prices[prices["symbol"] == symbol].rename(columns={"exit_price": "close"})
        gap = (bars["close"].rolling(20).mean() - bars["close"].rolling(50).mean()).round(9)
        bars["signal_long"] = (gap > 0) & (gap.shift() <= 0)
        bars["signal_exit"] = (gap < 0) & (gap.shift() >= 0)
        bars = bars[(bars["price_time"] >= start) & (bars["known_at"] <= end)]
        if len(bars) < 2:
            assert (r.strategy_return, r.strategy_trades, r.hold_return) == (None, None, None)
            continue
        assert (r.strategy_return, r.strategy_trades) == pytest.approx(account(bars))
        bought, sold = bars["open"].iloc[0], bars["close"].iloc[-1]
        assert r.hold_return == (pytest.approx(sold * 0.999 / (bought * 1.001) - 1) if bought > 0 else None)
