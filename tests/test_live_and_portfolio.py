"""Strategies on indicators, pooled growth, requests for missing bars and results of live positions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkbars.operators import signals as sg
from sparkbars.plans import live_jobs, quality_jobs, strategy_jobs

K = ["symbol", "interval"]
INTERVALS = {"1m": 60_000, "5m": 300_000, "15m": 900_000, "1h": 3_600_000, "4h": 14_400_000, "1d": 86_400_000}


def bars_of(spark, closes):
    """Made-up hourly bars with one price each."""
    times = pd.date_range("2025-01-01", periods=len(closes), freq="h")
    return spark.createDataFrame(
        pd.DataFrame({"symbol": "AAAAUSDX", "interval": "1h", "open_time": times, **dict.fromkeys(("open", "high", "low", "close"), closes), "volume": 0.3})
    )


def flags(df):
    rows = df.orderBy("open_time").collect()
    return [i for i, r in enumerate(rows) if r.signal_long], [i for i, r in enumerate(rows) if r.signal_exit]


def test_equal_values_give_no_signal(spark):
    flat = bars_of(spark, [0.1] * 40)
    for make in (sg.rsi_signals, sg.bollinger_signals, sg.vwap_signals, sg.breakout_signals):
        assert flags(make(flat)) == ([], [])
    # The fourth of four equal highs among 20 closes lies right on the upper band, the first three above it.
    on_band = bars_of(spark, [0.1] * 25 + [0.7] * 5)
    assert flags(sg.bollinger_signals(on_band)) == ([], [25, 26, 27])


def test_flags_of_a_worked_case(spark):
    closes = [10.0] * 20 + [11.0, 12.0, 9.0, 9.0, 8.0]
    df = bars_of(spark, closes)
    assert flags(sg.breakout_signals(df)) == ([20, 21], [22, 24])
    assert flags(sg.bollinger_signals(df))[1] == [20, 21]
    long, leave = flags(sg.rsi_signals(df))
    assert leave[:2] == [20, 21]


def test_breakout_report_delivers_curve_and_trades(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "breakout")
    stats = strategy_jobs.breakout_strategy_evaluation(spark, odd_dir, folder=folder).toPandas()
    trades, curve = (spark.read.parquet(f"{folder}/{t}") for t in ("trades", "curve"))
    assert stats["num_trades"].sum() == trades.count() > 0
    last = curve.groupBy(*K).agg(F.max_by("equity", "open_time").alias("e")).toPandas()
    assert stats.merge(last, on=K).eval("abs(final_equity - e)").max() < 1e-6
    assert len(stats) == len(last)
    three = strategy_jobs.indicator_strategy_evaluation(spark, odd_dir).toPandas()
    assert three.groupby("strategy").size().to_dict() == dict.fromkeys(("rsi", "bollinger", "vwap"), len(stats))


def test_portfolio_equals_series_filled_up_day_by_day(spark, data_dir):
    got = strategy_jobs.portfolio_equity(spark, data_dir).toPandas().sort_values(["strategy", "day"])
    curve = strategy_jobs.strategy_ledger(spark, data_dir, "sma").filter("walked").select(*K, "open_time", "equity").toPandas()
    curve["day"] = curve["open_time"].dt.normalize()
    daily = curve.sort_values("open_time").groupby([*K, "day"])["equity"].last().unstack("day") / 10_000
    days = pd.date_range(daily.columns.min(), daily.columns.max())
    growth = daily.reindex(columns=days).ffill(axis=1).fillna(1.0).mean().to_numpy()
    own = got[got["strategy"] == "sma"]
    assert pd.to_datetime(own["day"]).tolist() == days.tolist()
    assert own["growth"].to_numpy() == pytest.approx(growth, abs=2e-9)
    assert own["ret"].to_numpy() == pytest.approx(growth / np.append(1.0, growth[:-1]) - 1, abs=2e-9)
    assert own["drawdown"].to_numpy() == pytest.approx(growth / np.maximum(np.maximum.accumulate(growth), 1) - 1, abs=2e-9)
    assert own["active_series"].tolist() == daily.reindex(columns=days).notna().sum().tolist()


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_requests_cover_every_missing_bar_once(spark, folder, request):
    path = request.getfixturevalue(folder)
    got = quality_jobs.backfill_requests(spark, path).toPandas()
    landed = spark.read.parquet(f"{path}/klines.parquet").select(*K, "open_time").distinct().toPandas()
    end = int(dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)
    expected = []
    for (symbol, interval), times in landed.groupby(K)["open_time"]:
        step = INTERVALS.get(interval)
        if step is None:
            continue
        have, request_ = set(times), None
        for slot in range(-(-times.min() // step) * step, end - step + 1, step):
            if slot not in have:
                if request_ is None or slot >= request_[2] + 1_000 * step:
                    request_ = [symbol, interval, slot, slot, 0]
                    expected.append(request_)
                request_[3:] = [slot, request_[4] + 1]
    assert sorted(map(tuple, got.itertuples(index=False))) == sorted(map(tuple, expected))
    assert len(expected) > 0


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_live_results_equal_a_search_per_position(spark, folder, request):
    path = request.getfixturevalue(folder)
    got = {r.position_id: r for r in live_jobs.live_trade_results(spark, path).collect()}
    log = spark.read.parquet(f"{path}/position_updates.parquet").toPandas().sort_values(["updated_at", "update_id"])
    symbols = spark.createDataFrame([(s,) for s in log["symbol"].unique()], "symbol string")
    prices = live_jobs.market_prices(spark, path, symbols).toPandas().sort_values("known_at")
    expected = 0
    for position_id, rows in log.groupby("position_id", sort=False):
        active = rows["active"].tolist()
        if True not in active or False not in active[active.index(True) :]:
            assert position_id not in got
            continue
        opened = rows.iloc[active.index(True)]
        closed = rows.iloc[active.index(False, active.index(True))]
        r = got[position_id]
        assert (r.symbol, r.qty, r.entry_price, r.exit_time) == (opened["symbol"], opened["qty"], opened["entry_price"], closed["updated_at"])
        known = prices[(prices["symbol"] == r.symbol) & (prices["known_at"] <= closed["updated_at"])]
        assert (r.price_time, r.exit_price) == ((None, None) if known.empty else tuple(known.iloc[-1][["price_time", "exit_price"]]))
        if r.exit_price is not None:
            assert r.profit == pytest.approx(r.qty * (r.exit_price * 0.999 - r.entry_price * 1.001))
        expected += 1
    assert len(got) == expected > 0
