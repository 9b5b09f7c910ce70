"""Small hand-built cases with known answers (made-up bars, not market data)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkbars.functions.columns import nan_to_null
from sparkbars.operators import backtest as bt
from sparkbars.operators import indicators as ind
from sparkbars.operators import signals as sg
from sparkbars.sources import pages

T0 = dt.datetime(2024, 1, 1)

# Twelve hourly bars: (open, close); high/low are max/min of them +- 0.5.
F1 = [(10, 10), (10, 9), (9, 8), (8, 10), (10, 12), (13, 14), (14, 11), (11, 8), (8, 9), (9, 12), (12, 13),
      (14, 15)]


def f1_bars(spark, symbol="AAA", shift_days_from=None):
    rows = []
    for i, (o, c) in enumerate(F1):
        t = T0 + dt.timedelta(hours=i)
        if shift_days_from is not None and i >= shift_days_from:
            t += dt.timedelta(days=1)
        rows.append((symbol, "1h", t, float(o), float(max(o, c) + 0.5), float(min(o, c) - 0.5), float(c), 1.0))
    return spark.createDataFrame(rows, "symbol string, interval string, open_time timestamp, open double, "
                                       "high double, low double, close double, volume double")


def f1_ledger(spark, df=None):
    df = df if df is not None else f1_bars(spark)
    sig = sg.sma_cross(df, 2, 3)
    return bt.simulate_long_only(sig.select("symbol", "interval", "open_time", "close", "next_open",
                                            "signal_long", "signal_exit"))


def test_f1_indicators(spark):
    out = ind.add_atr(ind.add_ema(ind.add_sma(f1_bars(spark), [2, 3]), [3]), 3).orderBy("open_time").collect()
    assert out[1]["sma_2"] == 9.5 and out[2]["sma_3"] == 9.0 and out[0]["sma_2"] is None
    assert out[3]["sma_2"] == out[3]["sma_3"] == 9.0
    assert [r["true_range"] for r in out[:4]] == [1.0, 2.0, 2.0, 3.0]
    assert out[1]["atr_3"] is None and abs(out[2]["atr_3"] - 5 / 3) < 1e-12
    assert out[0]["ema_3"] == 10.0 and out[2]["ema_3"] == 8.75


def test_f1_backtest(spark):
    ledger = f1_ledger(spark).orderBy("open_time").collect()
    equity = [r["equity"] for r in ledger if r["walked"]]
    assert len(equity) == 11
    expected = [10000, 10000, 10000, 10000, 9221.5477, 10758.4723, 8453.0854, 6141.5508, 6141.5508, 6135.4153,
                6646.7000]
    assert all(abs(a - b) < 1e-4 for a, b in zip(equity, expected))
    trades = [r for r in ledger if r["sell"]]
    assert len(trades) == 1
    t = trades[0]
    assert t["entry_time"] == T0 + dt.timedelta(hours=4) and t["entry_price"] == 13.0 and t["exit_price"] == 8.0
    assert abs(t["ret"] - (-0.385845)) < 1e-6
    assert abs(t["pnl"] - 6141.5508) < 1e-4 and abs(t["profit"] - (-3858.4492)) < 1e-4
    stats = bt.performance_summary(f1_ledger(spark)).collect()[0]
    assert abs(stats["total_return"] - (-0.335330)) < 1e-6
    assert abs(stats["max_drawdown"] - (-0.429713)) < 1e-6
    assert abs(stats["sharpe_approx"] - (-19.017487)) < 1e-6
    assert stats["num_trades"] == 1


def test_f1_ema_crossover_flags(spark):
    out = sg.ema_cross(f1_bars(spark), 2, 3).orderBy("open_time").collect()
    assert [i for i, r in enumerate(out) if r["signal_long"]] == [3, 9]
    assert [i for i, r in enumerate(out) if r["signal_exit"]] == [1, 7]


@pytest.mark.parametrize("bad", [0.0, None, float("nan")])
def test_unfillable_next_open_loses_signals(spark, bad):
    df = f1_bars(spark).withColumn(
        "open", F.when(F.col("open_time") == T0 + dt.timedelta(hours=5), F.lit(bad).cast("double"))
        .otherwise(F.col("open"))
    ).withColumn("open", nan_to_null("open"))
    ledger = f1_ledger(spark, df).collect()
    assert sum(r["walked"] for r in ledger) == 11
    assert not any(r["buy"] for r in ledger if r["open_time"] == T0 + dt.timedelta(hours=4))
    assert not any(r["sell"] for r in ledger)


def test_f1_mixed_with_other_symbol_and_time_gap(spark):
    base = {r["open_time"]: r["equity"] for r in f1_ledger(spark).collect() if r["walked"]}
    moved = f1_ledger(spark, f1_bars(spark, shift_days_from=6).unionByName(f1_bars(spark, "BBB"))).collect()
    moved_eq = [r["equity"] for r in sorted(moved, key=lambda r: r["open_time"]) if r["walked"] and r["symbol"] == "AAA"]
    assert moved_eq == [base[k] for k in sorted(base)]


def test_flat_prices_never_cross(spark):
    rows = [("FLAT", "1h", T0 + dt.timedelta(hours=i), 0.1, 0.1, 0.1, 0.1, 1.0) for i in range(250)]
    df = spark.createDataFrame(rows, "symbol string, interval string, open_time timestamp, open double, "
                                     "high double, low double, close double, volume double")
    out = ind.add_sma(df, [10, 50, 200]).filter("sma_200 is not null").collect()
    assert all(r["sma_10"] == r["sma_50"] == r["sma_200"] == 0.1 for r in out)
    sig = sg.sma_cross(df, 5, 30).collect()
    assert not any(r["signal_long"] or r["signal_exit"] for r in sig)
    led = bt.simulate_long_only(sg.sma_cross(df, 5, 30))
    stats = bt.performance_summary(led).collect()[0]
    assert stats["sharpe_approx"] == 0.0 and stats["num_trades"] == 0 and stats["final_equity"] == 10000.0


def test_alligator_position_reversal_rules(spark):
    # L . S . L x S L S y  (an entry implies the other side's exit)
    ev = ["L", ".", "S", ".", "L", "x", "S", "L", "S", "y"]
    rows = []
    for i, e in enumerate(ev):
        rows.append(("AAA", "1h", T0 + dt.timedelta(hours=i), e == "L", e == "S", e in ("x", "S"), e in ("y", "L")))
    df = spark.createDataFrame(rows, "symbol string, interval string, open_time timestamp, long_entry boolean, "
                                     "short_entry boolean, long_exit boolean, short_exit boolean")
    out = sg.alligator_position(df).orderBy("open_time").collect()
    assert [r["position"] for r in out] == [1, 1, 0, 0, 1, 0, -1, 0, -1, 0]


def test_measures_of_a_known_curve(spark):
    rows = [("AAA", "1h", T0 + dt.timedelta(hours=i), e) for i, e in enumerate([100.0, 110.0, 99.0, 121.0])]
    curve = spark.createDataFrame(rows, "symbol string, interval string, open_time timestamp, equity double")
    m = bt.add_curve_measures(curve).orderBy("open_time").collect()
    assert [round(r["ret"], 6) for r in m] == [0.0, 0.1, -0.1, 0.222222]
    assert round(min(r["drawdown"] for r in m), 6) == -0.1
    s6048 = bt.sharpe_ratio(curve, 0.0, 6048).collect()[0]["sharpe_ratio"]
    s8760 = bt.sharpe_ratio(curve, 0.0, 8760).collect()[0]["sharpe_ratio"]
    assert abs(s6048 - 36.181361) < 1e-6 and abs(s8760 - 43.544275) < 1e-6


def test_pages_decode_both_formats_and_skip_bad_bodies(spark):
    # Made-up exchange responses: one of each format, an empty page, an error object, a cut-off body.
    bodies = [
        (1, "klines", '[[1704067200000, "10.0", "10.5", "9.5", "10.0", "1.0", 1704070799999, "10.0", 3, '
                      '"0.4", "4.0", "0"]]'),
        (2, "ohlcv", "[[1704067200000, 10.0, 10.5, 9.5, 10.0, 1.0]]"),
        (3, "klines", "[]"),
        (4, "klines", '{"code": -1121, "msg": "Invalid symbol."}'),
        (5, "ohlcv", "[[1704067200000, 10.0, 10.5"),
    ]
    df = spark.createDataFrame(
        [(pid, src, "AAAUSDX" if src == "klines" else "AAA/USDX", "1h", 0, T0, body) for pid, src, body in bodies],
        "page_id long, source string, symbol string, interval string, start_ms long, landed_at timestamp, "
        "body string",
    )
    k = pages.decode_klines(df.filter("source = 'klines'")).collect()
    o = pages.decode_ohlcv(df.filter("source = 'ohlcv'")).collect()
    assert len(k) == 1 and len(o) == 1
    assert k[0]["open"] == o[0]["open"] == 10.0 and k[0]["number_of_trades"] == 3 and k[0]["ignore"] == "0"
    assert k[0]["open_time"] == dt.datetime(2024, 1, 1)
    bad = {r["page_id"]: r["reason"] for r in pages.bad_pages(df).collect()}
    assert bad == {4: "not_json_array", 5: "not_json_array"}
    merged = pages.decode_any(df.unionByName(df.withColumn("page_id", F.col("page_id") + 10))).select(
        "symbol").distinct().collect()
    assert [r["symbol"] for r in merged] == ["AAAUSDX"]


def test_bad_arguments_raise_before_any_job(spark):
    with pytest.raises(ValueError):
        sg.sma_cross(f1_bars(spark), 50, 10)
    with pytest.raises(ValueError):
        sg.strategy_signals(f1_bars(spark), "rsi")
