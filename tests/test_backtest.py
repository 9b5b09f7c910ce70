"""Backtests against the sequential bar-by-bar model, on the small tables with odd rows."""

from __future__ import annotations

import pandas as pd
import pytest

import models
from sparkbars.plans import strategy_jobs as sj

MONEY_TOL = 1e-5
RATIO_TOL = 1e-8


@pytest.fixture(scope="module")
def odd_bars(odd_dir):
    return models.dedup_bars(pd.read_parquet(f"{odd_dir}/klines.parquet"))


def _compare_stats(expected: pd.DataFrame, got: pd.DataFrame):
    m = expected.merge(got, on=["symbol", "interval"], suffixes=("_e", "_g"), how="outer", indicator=True)
    assert (m["_merge"] == "both").all(), m[m["_merge"] != "both"]
    assert (m["num_trades_e"] == m["num_trades_g"]).all()
    assert (m["final_equity_e"] - m["final_equity_g"]).abs().max() < MONEY_TOL
    for c in ["total_return", "max_drawdown", "sharpe_approx"]:
        assert (m[c + "_e"] - m[c + "_g"]).abs().max() < RATIO_TOL, c


@pytest.mark.parametrize(
    "strategy, job",
    [("sma", sj.evaluate_sma), ("ema", sj.evaluate_ema), ("alligator", sj.evaluate_alligator)],
)
def test_evaluate_matches_sequential_model(spark, odd_dir, odd_bars, strategy, job):
    expected, _, _, _ = models.evaluate(odd_bars, strategy)
    _compare_stats(expected, job(spark, odd_dir).toPandas())


def test_trades_fills_and_curve_match_sequential_model(spark, odd_dir, odd_bars):
    _, curves, trades, fills = models.evaluate(odd_bars, "sma")
    got_curve = sj.equity_curve(spark, odd_dir).toPandas()
    m = curves.merge(got_curve, on=["symbol", "interval", "open_time"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["equity_x"] - m["equity_y"]).abs().max() < MONEY_TOL

    got_trades = sj.trade_ledger(spark, odd_dir).toPandas()
    t = trades.merge(got_trades, on=["symbol", "interval", "entry_time"], how="outer", indicator=True)
    assert (t["_merge"] == "both").all()
    assert (t["exit_time_x"] == t["exit_time_y"]).all()
    assert (t["pnl_x"] - t["pnl_y"]).abs().max() < MONEY_TOL
    assert (t["profit_x"] - t["profit_y"]).abs().max() < MONEY_TOL
    assert (t["ret_x"] - t["ret_y"]).abs().max() < RATIO_TOL

    got_fills = sj.fills_and_fees(spark, odd_dir).toPandas()
    f = fills.merge(got_fills, on=["symbol", "interval", "open_time", "side"], how="outer", indicator=True)
    assert (f["_merge"] == "both").all()
    assert ((f["qty_x"] - f["qty_y"]).abs() / f["qty_x"]).max() < 1e-12
    assert (f["cash_after_x"] - f["cash_after_y"]).abs().max() < MONEY_TOL


def test_series_under_two_bars_give_no_row(spark, data_dir):
    stats = sj.evaluate_sma(spark, data_dir)
    bars = sj.tradable_bars(spark, data_dir).groupBy("symbol", "interval").count()
    assert stats.count() == bars.filter("count >= 2").count()
